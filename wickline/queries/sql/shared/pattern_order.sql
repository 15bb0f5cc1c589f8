['Engulfing', 'Hammer', 'InvertedHammer', 'ShootingStar', 'Doji', 'DragonflyDoji', 'GravestoneDoji',
 'PiercingLine', 'DarkCloudCover', 'SpinningTop', 'Marubozu', 'AbandonedBaby', 'CounterAttack', 'HangingMan']

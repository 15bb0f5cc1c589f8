['Engulfing', 'Hammer', 'ShootingStar', 'Doji', 'InvertedHammer', 'PiercingLine', 'DarkCloudCover']

WITH {{history_signals}}
SELECT symbol, trade_date, engulfing, hammer, inverted_hammer, shooting_star, doji, dragonfly_doji, gravestone_doji,
    piercing_line, dark_cloud_cover, spinning_top, marubozu, abandoned_baby, counterattack, hanging_man
FROM signals

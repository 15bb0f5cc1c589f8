WITH {{history_signals}}
SELECT symbol, trade_date, dragonfly_doji AS signal FROM signals WHERE dragonfly_doji != 0

WITH {{history_signals}}
SELECT symbol, trade_date, engulfing AS signal FROM signals WHERE engulfing != 0

WITH {{history_signals}}
SELECT symbol, trade_date, hammer AS signal FROM signals WHERE hammer != 0

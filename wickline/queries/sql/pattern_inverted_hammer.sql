WITH {{history_signals}}
SELECT symbol, trade_date, inverted_hammer AS signal FROM signals WHERE inverted_hammer != 0

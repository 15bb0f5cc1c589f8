WITH {{history_signals}}
SELECT symbol, trade_date, doji AS signal FROM signals WHERE doji != 0

WITH {{history_signals}}
SELECT symbol, trade_date, abandoned_baby AS signal FROM signals WHERE abandoned_baby != 0

WITH {{history_signals}}
SELECT symbol, trade_date, hanging_man AS signal FROM signals WHERE hanging_man != 0

WITH {{history_signals}}
SELECT symbol, trade_date, piercing_line AS signal FROM signals WHERE piercing_line != 0

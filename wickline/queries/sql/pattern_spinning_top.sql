WITH {{history_signals}}
SELECT symbol, trade_date, spinning_top AS signal FROM signals WHERE spinning_top != 0

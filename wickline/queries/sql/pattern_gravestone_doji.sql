WITH {{history_signals}}
SELECT symbol, trade_date, gravestone_doji AS signal FROM signals WHERE gravestone_doji != 0

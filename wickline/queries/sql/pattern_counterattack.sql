WITH {{history_signals}}
SELECT symbol, trade_date, counterattack AS signal FROM signals WHERE counterattack != 0

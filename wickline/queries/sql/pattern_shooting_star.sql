WITH {{history_signals}}
SELECT symbol, trade_date, shooting_star AS signal FROM signals WHERE shooting_star != 0

WITH {{history_signals}}
SELECT symbol, trade_date, pattern_name, signal, direction FROM matches

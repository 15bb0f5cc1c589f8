WITH {{tagged}}
SELECT symbol, trade_date, pattern_pos, pattern_name FROM tagged_names

WITH {{history_signals}}
SELECT symbol, trade_date, 'InsideBar' AS pattern_name, 0 AS registry_pos, 100 * col AS signal
FROM signals WHERE h < p.h AND l > p.l
UNION ALL
SELECT symbol, trade_date, 'Doji', 1, doji FROM signals WHERE doji != 0
UNION ALL
SELECT symbol, trade_date, 'Gap', 2, if(l > p.h, 100, -100) FROM signals WHERE l > p.h OR h < p.l

WITH {{history_signals}}
SELECT symbol, trade_date, pattern_name, direction,
    if(signal > 0, (h * 1.005)::DOUBLE, (l * 0.995)::DOUBLE) AS marker_price,
    if(signal > 0, '^', 'v') AS marker, if(signal > 0, 'lime', 'red') AS color
FROM matches

WITH {{surrounding}}
SELECT symbol, event_date, pos, rel_pos, bar_date,
    CASE WHEN pos >= 4 THEN (sum(close_price) OVER (w ROWS 4 PRECEDING))::DOUBLE / 5 END AS sma5,
    CASE WHEN pos >= 19 THEN (sum(close_price) OVER (w ROWS 19 PRECEDING))::DOUBLE / 20 END AS sma20
FROM surrounding WINDOW w AS (PARTITION BY symbol, event_date ORDER BY pos)

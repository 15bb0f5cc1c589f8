WITH {{bars}}
SELECT symbol, trade_date, i AS bar_ordinal, close_price,
    CASE WHEN i >= 4 THEN (sum(close_price) OVER (w ROWS 4 PRECEDING))::DOUBLE / 5 END AS sma5,
    CASE WHEN i >= 19 THEN (sum(close_price) OVER (w ROWS 19 PRECEDING))::DOUBLE / 20 END AS sma20,
    if(close_price >= open_price, 'up', 'down') AS volume_direction
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY i)

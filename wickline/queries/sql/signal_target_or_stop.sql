WITH {{history_signals}},
calls AS (SELECT DISTINCT symbol, trade_date, i, direction, c FROM matches),
later AS (
    SELECT s.symbol, s.trade_date, direction, b.trade_date AS later_date, b.i - s.i AS distance,
        100 * b.high_price::DECIMAL(30, 4) >= 105 * c AS up, 100 * b.low_price::DECIMAL(30, 4) <= 95 * c AS down
    FROM calls s LEFT JOIN bars b ON b.symbol = s.symbol AND b.i BETWEEN s.i + 1 AND s.i + 20
)
SELECT symbol, trade_date, direction,
    coalesce(arg_min(if(if(direction = 'bullish', down, up), 'stop', 'target'), distance) FILTER (up OR down),
        if(count(distance) = 20, 'expired', 'pending')) AS outcome,
    min(later_date) FILTER (up OR down) AS exit_date, min(distance) FILTER (up OR down) AS bars_held
FROM later GROUP BY symbol, trade_date, direction

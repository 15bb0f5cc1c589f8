WITH {{history_signals}},
changes AS (
    SELECT *, avg(change) OVER (PARTITION BY horizon) AS baseline
    FROM (
        SELECT a.symbol, a.i, horizon, b.close_price::DOUBLE / a.close_price::DOUBLE - 1 AS change
        FROM (SELECT *, unnest([1, 4, 20]) AS horizon FROM bars) a
        JOIN bars b ON b.symbol = a.symbol AND b.i = a.i + horizon
    )
)
SELECT pattern_name, direction, horizon, count(*) AS signal_count, avg(change) AS mean_return,
    median(change) AS median_return, avg((change * signal > 0)::INT) AS hit_rate, min(baseline) AS baseline_return
FROM matches JOIN changes USING (symbol, i) GROUP BY ALL

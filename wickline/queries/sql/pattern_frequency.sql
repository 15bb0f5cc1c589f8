WITH {{tagged}},
periods AS (
    SELECT *, count(*) OVER (PARTITION BY period) AS period_bars
    FROM (
        SELECT symbol, i, unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
        FROM tagged
    )
)
SELECT pattern_name, period, count(*) AS event_count, count(DISTINCT symbol) AS symbol_count,
    count(*) / min(period_bars) AS bar_share
FROM tagged_events JOIN periods USING (symbol, i) GROUP BY ALL

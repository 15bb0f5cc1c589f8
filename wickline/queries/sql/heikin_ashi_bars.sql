WITH {{bars}},
closed AS (SELECT *, list_sum([open_price, high_price, low_price, close_price])::DOUBLE / 4 AS ha_close FROM bars),
opened AS (
    SELECT *, list_reduce(
        [first(list_sum([open_price, close_price])::DOUBLE / 2) OVER w] || (list(ha_close) OVER w)[:i],
        lambda a, b: (a + b) / 2
    ) AS ha_open
    FROM closed WINDOW w AS (PARTITION BY symbol ORDER BY i)
)
SELECT symbol, trade_date, ha_open, greatest(high_price::DOUBLE, ha_open, ha_close) AS ha_high,
    least(low_price::DOUBLE, ha_open, ha_close) AS ha_low, ha_close
FROM opened

WITH {{bars}},
so_far AS (SELECT *, list(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY i) AS closes FROM bars)
SELECT symbol, trade_date, close_price,
    CASE WHEN i >= 4 THEN list_reduce([list_avg(closes[:5])] || closes[6:], lambda e, c: e + 2 * (c - e) / 6)
        END AS ema5,
    CASE WHEN i >= 19 THEN list_reduce([list_avg(closes[:20])] || closes[21:], lambda e, c: e + 2 * (c - e) / 21)
        END AS ema20
FROM so_far

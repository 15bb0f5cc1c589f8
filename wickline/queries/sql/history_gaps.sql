WITH {{bars}},
market AS (SELECT DISTINCT trade_date AS day FROM bars)
SELECT a.symbol, a.trade_date AS before_date, b.trade_date AS after_date, count(*)::INT AS missed_days,
    min(day) AS first_missed, max(day) AS last_missed, b.open_price::DOUBLE / a.close_price::DOUBLE AS price_ratio
FROM bars a JOIN bars b ON b.symbol = a.symbol AND b.i = a.i + 1
JOIN market ON day > a.trade_date AND day < b.trade_date GROUP BY ALL

WITH trades AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY traded_at, trade_id) - 1 AS place
    FROM (SELECT DISTINCT * FROM trade_prints WHERE price > 0 AND quantity > 0)
),
candles AS (
    SELECT symbol AS history, place // 10 AS moment, min(traded_at) AS started_at, max(traded_at) AS ended_at,
        arg_min(price, place) AS open_price, max(price) AS high_price, min(price) AS low_price,
        arg_max(price, place) AS close_price, sum(quantity)::BIGINT AS volume, count(*)::INT AS trade_count
    FROM trades GROUP BY ALL
),
{{signals}}
SELECT history AS symbol, moment AS bar_no, started_at, ended_at, open_price, high_price, low_price, close_price,
    volume, trade_count, detected AS patterns
FROM labels

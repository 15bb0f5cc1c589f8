SELECT symbol, traded_at::DATE AS trade_date, first(price ORDER BY traded_at, trade_id) AS open_price,
    max(price) AS high_price, min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price,
    sum(quantity)::BIGINT AS volume, count(*) AS trade_count,
    sum(price::DECIMAL(38, 4) * quantity)::DOUBLE / sum(quantity) AS avg_price
FROM (SELECT DISTINCT * FROM trade_prints WHERE price > 0 AND quantity > 0) GROUP BY ALL

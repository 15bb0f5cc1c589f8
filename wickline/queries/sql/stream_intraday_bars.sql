SELECT symbol, window_start, first(price ORDER BY traded_at, trade_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY traded_at, trade_id) AS close_price, sum(quantity)::BIGINT AS volume,
    count(*) AS trade_count
FROM (SELECT DISTINCT *, time_bucket(INTERVAL 15 MINUTE, traded_at) AS window_start FROM trade_prints)
WHERE price > 0 AND quantity > 0 AND received_at <= window_start + INTERVAL 25 MINUTE GROUP BY ALL

SELECT quote_id, source_file, landed_at, symbol, series, date1 AS trade_date,
    open_price, high_price, low_price, close_price, ttl_trd_qnty AS volume
FROM daily_quotes

WITH {{quotes}},
winners AS (
    SELECT * FROM listed_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY quote_id DESC) = 1
)
SELECT symbol, series, trade_date, open_price, high_price, low_price, close_price, volume,
    lag(trade_date) OVER w AS prior_date, lag(close_price) OVER w AS prior_close
FROM winners WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date) QUALIFY lead(trade_date) OVER w IS NULL

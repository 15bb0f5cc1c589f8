WITH {{quotes}},
firsts AS (
    SELECT * FROM listed_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY quote_id) = 1
)
SELECT symbol, series, trade_date, prev_close AS stated_close, lag(trade_date) OVER w AS prior_date,
    lag(close_price) OVER w AS prior_close
FROM firsts WINDOW w AS (PARTITION BY symbol, series ORDER BY trade_date) QUALIFY stated_close != prior_close

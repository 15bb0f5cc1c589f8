WITH {{quotes}}
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, quote_id, source_file
FROM equity_quotes QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id) = 1

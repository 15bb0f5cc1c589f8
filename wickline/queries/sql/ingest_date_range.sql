WITH {{quotes}},
{{ingest_days}}
SELECT lower(symbol) AS symbol_key, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume
FROM equity_quotes WHERE source_file IN (FROM trading_files)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id) = 1

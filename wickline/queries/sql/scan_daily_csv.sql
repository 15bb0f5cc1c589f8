WITH {{quotes}},
{{ingest_days}}
SELECT quote_id, source_file, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume
FROM quotes WHERE is_valid AND source_file IN (FROM trading_files)

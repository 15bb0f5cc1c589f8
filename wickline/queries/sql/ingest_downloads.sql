WITH {{downloads}},
{{ingest_days}}
SELECT board, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume, download_id
FROM lines WHERE is_valid AND series = 'EQ' AND file_name IN (FROM trading_files)
QUALIFY row_number() OVER (PARTITION BY board, symbol, trade_date ORDER BY download_id, line_no) = 1

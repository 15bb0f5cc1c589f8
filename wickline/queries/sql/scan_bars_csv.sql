WITH {{bar_files}}
SELECT file_path, line_no, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume
FROM lines WHERE is_valid

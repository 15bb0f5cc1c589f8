WITH {{labelled_files}}
SELECT file_path, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume,
    {{names}} AS patterns
FROM lines WHERE is_valid AND ends_with(file_path, '.csv')

WITH {{bar_files}},
candles AS (SELECT *, file_path AS history, trade_date AS moment FROM file_bars),
{{signals}}
SELECT file_path, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume,
    replace(to_json(detected), ',', ', ') AS patterns_json
FROM labels

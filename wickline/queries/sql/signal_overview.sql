WITH {{labelled_files}},
candles AS (SELECT *, file_path AS history, trade_date AS moment FROM file_bars),
{{signals}}
SELECT file_path, trade_date, open_price, high_price, low_price, close_price, bullish, bearish,
    CASE WHEN len(bullish) > 0 THEN (h * 1.005)::DOUBLE END AS bullish_marker,
    CASE WHEN len(bearish) > 0 THEN (l * 0.995)::DOUBLE END AS bearish_marker,
    regexp_replace(split_part(file_path, '/', -1), '([^.].*)\.[^.]*$', '\1') || '.png' AS image_name
FROM labels WHERE file_path IN (SELECT file_path FROM matches)

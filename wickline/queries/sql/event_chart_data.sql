WITH {{labelled_files}}
SELECT e.file_path, e.trade_date AS event_date, b.i - greatest(e.i - 20, 0) AS pos, b.trade_date AS bar_date,
    b.open_price, b.high_price, b.low_price, b.close_price,
    'Patterns: ' || array_to_string(e.names, ', ') || ' on ' || e.trade_date AS title,
    coalesce(e.symbol, 'Unknown') || '_' || e.trade_date || '_' || replace(array_to_string(e.names, '_'), ' ', '_')
        || '.png' AS image_name
FROM file_bars e JOIN file_bars b ON b.file_id = e.file_id AND b.i BETWEEN e.i - 20 AND e.i WHERE len(e.names) > 0

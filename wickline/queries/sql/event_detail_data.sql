WITH {{labelled_files}},
featured_bars AS (
    SELECT *, list_filter(names, lambda name: list_contains({{featured}}, name)) AS featured
    FROM file_bars WHERE ends_with(file_path, '.csv')
)
SELECT e.file_path, e.trade_date AS event_date, b.i - greatest(e.i - 20, 0) AS pos, b.i - e.i AS rel_pos,
    b.trade_date AS bar_date, b.open_price, b.high_price, b.low_price, b.close_price, b.volume,
    if(b.close_price >= b.open_price, 'up', 'down') AS volume_direction,
    CASE WHEN pos >= 4 THEN (sum(b.close_price) OVER (w ROWS 4 PRECEDING))::DOUBLE / 5 END AS sma5,
    CASE WHEN pos >= 19 THEN (sum(b.close_price) OVER (w ROWS 19 PRECEDING))::DOUBLE / 20 END AS sma20,
    coalesce(e.symbol, 'UNKNOWN') || '_' || strftime(e.trade_date, '%Y%m%d') || '_' || array_to_string(featured, '_')
        || '.png' AS image_name
FROM featured_bars e JOIN file_bars b ON b.file_id = e.file_id AND b.i BETWEEN e.i - 20 AND e.i + 4
WHERE len(featured) > 0 WINDOW w AS (PARTITION BY e.file_id, e.i ORDER BY b.i)

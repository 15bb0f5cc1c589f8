WITH usable AS (
    SELECT *, row_id > min(row_id) OVER (PARTITION BY symbol, trade_date) AS repeated,
        trade_date < max(trade_date) OVER (PARTITION BY symbol ORDER BY row_id) AS late,
        count(DISTINCT struct_pack(open_price, high_price, low_price, close_price, volume))
            OVER (PARTITION BY symbol, trade_date) > 1 AS conflicting
    FROM bar_history
    WHERE trade_date IS NOT NULL AND open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
)
SELECT b.symbol, count(*) AS row_count, count(*) - count(u.row_id) AS unusable_rows,
    count(*) FILTER (u.high_price < greatest(u.open_price, u.close_price)
        OR u.low_price > least(u.open_price, u.close_price)) AS inconsistent_rows,
    count(u.row_id) FILTER (coalesce(u.volume, 0) <= 0) AS no_volume_rows, count(*) FILTER (repeated) AS repeated_rows,
    count(DISTINCT u.trade_date) FILTER (conflicting) AS conflicting_dates, count(*) FILTER (late) AS late_rows
FROM bar_history b LEFT JOIN usable u ON u.row_id = b.row_id GROUP BY ALL

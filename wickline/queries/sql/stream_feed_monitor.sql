WITH {{quotes}}
SELECT landed_at::DATE AS landed_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_valid AND landed_at::DATE > trade_date) AS late_rows,
    (max(landed_at::DATE - trade_date) FILTER (is_valid))::INT AS max_delay_days
FROM quotes GROUP BY ALL

WITH {{quotes}},
{{ingest_days}}
SELECT file_date,
    CASE WHEN on_weekend THEN 'weekend' WHEN count(quote_id) = 0 THEN 'missing'
        WHEN bool_or(is_valid) THEN 'loaded' ELSE 'unreadable' END AS status,
    count(quote_id) AS row_count, count(*) FILTER (is_valid) AS valid_rows,
    count(*) FILTER (is_valid AND series = 'EQ') AS equity_rows,
    count(*) FILTER (is_valid AND trade_date != file_date) AS other_day_rows, count(DISTINCT landed_at) AS deliveries
FROM ingest_days LEFT JOIN quotes ON source_file = daily_file GROUP BY file_date, on_weekend

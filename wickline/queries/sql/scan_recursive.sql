WITH {{bar_files}}
SELECT f.file_path, split_part(f.file_path, '/', -1) AS base_name, ends_with(f.file_path, '.csv') AS is_csv,
    count(*) OVER (PARTITION BY split_part(f.file_path, '/', -1)) AS same_name_files, f.readable,
    count(line_no) AS data_lines, count(*) FILTER (is_valid) AS valid_lines,
    count(DISTINCT trade_date) FILTER (is_valid) AS distinct_dates,
    min(trade_date) FILTER (is_valid) AS first_date, max(trade_date) FILTER (is_valid) AS last_date
FROM files f LEFT JOIN lines USING (file_id) GROUP BY f.file_path, f.readable

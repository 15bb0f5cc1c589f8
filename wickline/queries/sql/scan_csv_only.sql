WITH {{bar_files}}
SELECT f.file_path, f.readable, count(line_no) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
    count(*) FILTER (is_valid) AS valid_lines
FROM files f LEFT JOIN lines USING (file_id) WHERE ends_with(f.file_path, '.csv') GROUP BY ALL

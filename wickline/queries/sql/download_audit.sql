WITH {{downloads}},
counted AS (
    SELECT f.download_id, f.board, f.file_name,
        CASE WHEN f.http_status IS DISTINCT FROM 200 THEN 'failed' WHEN NOT f.readable THEN 'unreadable'
            WHEN count(line_no) = 0 THEN 'empty' WHEN bool_or(is_valid) THEN 'loaded' ELSE 'rejected' END AS status,
        count(line_no) AS data_lines, count(*) FILTER (malformed) AS malformed_lines,
        count(*) FILTER (is_valid) AS valid_lines
    FROM files f LEFT JOIN lines USING (file_id) GROUP BY f.download_id, f.board, f.file_name, f.http_status, f.readable
)
SELECT *, NOT bool_or(status = 'loaded') OVER (PARTITION BY board, file_name) AS needs_retry FROM counted

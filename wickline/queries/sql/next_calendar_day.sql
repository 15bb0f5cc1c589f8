WITH {{requests}}
SELECT request_id, end_text, strftime(end_date + 1, '%d%m%Y') AS next_text
FROM requests JOIN ingest_requests USING (request_id)

WITH {{requests}}
SELECT request_id, start_date, end_date,
    CASE WHEN start_date IS NULL THEN 'bad_start' WHEN end_date IS NULL THEN 'bad_end'
        WHEN start_date > end_date THEN 'reversed' WHEN start_date = end_date THEN 'empty' ELSE 'ok' END AS status,
    strftime(start_date + 1, '%d%m%Y') AS next_text, strftime(start_date, '%d-%m-%Y') AS day_first,
    strftime(start_date, '%Y-%m-%d') AS iso, strftime(start_date, '%Y%m%d') AS compact,
    coalesce(isodow(start_date) > 5, false) AS is_weekend
FROM requests

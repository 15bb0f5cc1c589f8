WITH {{requests}}
SELECT request_id, calendar_date, day_index, strftime(calendar_date, '%d%m%Y') AS date_text,
    isodow(calendar_date) > 5 AS is_weekend
FROM requested_days

WITH {{requests}}
SELECT request_id, coalesce(isodow(start_date) > 5, false) AS starts_on_weekend,
    coalesce(isodow(end_date) > 5, false) AS ends_on_weekend
FROM requests

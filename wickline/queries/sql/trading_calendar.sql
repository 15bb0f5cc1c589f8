WITH {{requests}}
SELECT request_id, calendar_date AS trade_date
FROM requested_days WHERE calendar_date < end_date AND isodow(calendar_date) <= 5

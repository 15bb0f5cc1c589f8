WITH {{requests}}
SELECT request_id, calendar_date AS trade_date,
    'sec_bhavdata_full_' || strftime(calendar_date, '%d%m%Y') || '.csv' AS file_name,
    'https://archive.example/daily/' || file_name AS url,
    file_name IN (SELECT source_file FROM daily_quotes) AS landed
FROM requested_days WHERE calendar_date < end_date AND isodow(calendar_date) <= 5

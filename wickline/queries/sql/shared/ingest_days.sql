ingest_days AS (
    SELECT day::DATE AS file_date, isodow(day) > 5 AS on_weekend,
        'sec_bhavdata_full_' || strftime(day, '%d%m%Y') || '.csv' AS daily_file
    FROM range(DATE '2024-01-01', DATE '2025-04-05', INTERVAL 1 DAY) AS days(day)
),
trading_files AS (SELECT daily_file FROM ingest_days WHERE NOT on_weekend)

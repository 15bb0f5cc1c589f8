texts AS (
    SELECT *, file_path AS file_id,
        ['symbol', 'series', 'date', 'open', 'high', 'low', 'close', 'volume'] AS bar_columns,
        ['date', 'open', 'high', 'low', 'close', 'volume', 'patterns'] AS required,
        '(19|20|21)[0-9]{2}-[0-9]{1,2}-[0-9]{1,2}' AS date_shape, 'year first' AS date_format
    FROM labelled_files
),
{{csv_lines}}

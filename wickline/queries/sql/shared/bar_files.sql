texts AS (
    SELECT *, file_path AS file_id,
        ['symbol', 'series', 'date', 'open', 'high', 'low', 'close', 'volume'] AS bar_columns,
        bar_columns AS required, '[0-9]{1,2}-[0-9]{1,2}-(19|20|21)[0-9]{2}' AS date_shape, 'day first' AS date_format
    FROM symbol_files
),
{{csv_lines}}

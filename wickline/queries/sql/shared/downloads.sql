texts AS (
    SELECT * REPLACE (CASE WHEN http_status = 200 THEN file_text END AS file_text), download_id AS file_id,
        ['symbol', 'series', 'date1', 'open_price', 'high_price', 'low_price', 'close_price', 'ttl_trd_qnty']
            AS bar_columns,
        bar_columns || ['prev_close', 'last_price', 'avg_price', 'turnover_lacs', 'no_of_trades', 'deliv_qty',
            'deliv_per'] AS required,
        '[0-9]{1,2}-[A-Za-z]{3}-(19|20|21)[0-9]{2}' AS date_shape, 'exchange' AS date_format
    FROM daily_downloads
),
{{csv_lines}}

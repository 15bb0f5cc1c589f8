trimmed_quotes AS (
    SELECT quote_id, source_file, landed_at,
        nullif(regexp_replace(COLUMNS(* EXCLUDE (quote_id, source_file, landed_at)), {{padding}}, '', 'g'), '')
    FROM daily_quotes
),
typed_quotes AS (
    SELECT quote_id, source_file, landed_at, symbol, series,
        CASE WHEN regexp_full_match(date1, '[0-9]{1,2}-[A-Za-z]{3}-(19|20|21)[0-9]{2}')
            THEN try_strptime(date1, '%d-%b-%Y')::DATE END AS trade_date,
        CASE WHEN regexp_full_match(COLUMNS('_price$|^prev_close$'), '[0-9]{1,14}(\.[0-9]{1,4})?')
            THEN nullif(TRY_CAST(COLUMNS('_price$|^prev_close$') AS DECIMAL(18, 4)), 0) END,
        CASE WHEN regexp_full_match(ttl_trd_qnty, '[0-9]{1,18}') THEN TRY_CAST(ttl_trd_qnty AS BIGINT) END AS volume
    FROM trimmed_quotes
),
quotes AS (
    SELECT *,
        symbol IS NOT NULL AND trade_date IS NOT NULL AND open_price IS NOT NULL AND high_price IS NOT NULL
            AND low_price IS NOT NULL AND close_price IS NOT NULL AS is_valid
    FROM typed_quotes
),
equity_quotes AS (SELECT * FROM quotes WHERE is_valid AND series = 'EQ'),
listed_quotes AS (SELECT * FROM quotes WHERE is_valid AND series IS NOT NULL)

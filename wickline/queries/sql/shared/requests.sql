requests AS (
    SELECT request_id,
        CASE WHEN regexp_full_match(COLUMNS('(.*)_text'), '[0-9]{4}(19|20|21)[0-9]{2}')
            THEN try_strptime(COLUMNS('(.*)_text'), '%d%m%Y')::DATE END AS '\1_date'
    FROM ingest_requests
),
requested_days AS (
    SELECT *, start_date + day_index AS calendar_date
    FROM (SELECT *, unnest(range(end_date - start_date + 1))::INT AS day_index FROM requests)
)

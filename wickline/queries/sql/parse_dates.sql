WITH {{quotes}}
SELECT quote_id, trade_date,
    CASE WHEN regexp_full_match(source_file, 'sec_bhavdata_full_[0-9]{4}(19|20|21)[0-9]{2}\.csv')
        THEN try_strptime(source_file[19:26], '%d%m%Y')::DATE END AS file_date
FROM quotes

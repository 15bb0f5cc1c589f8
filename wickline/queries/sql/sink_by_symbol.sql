WITH {{quotes}}
SELECT lower(symbol) AS symbol_key, count(*) AS row_count, count(DISTINCT symbol) AS spellings,
    count(DISTINCT series) AS series_count, min(trade_date) AS first_date, max(trade_date) AS last_date,
    coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM listed_quotes GROUP BY ALL

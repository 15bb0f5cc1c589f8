WITH {{quotes}},
{{bars}},
offers AS (
    SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
        'kept' AS action, NULL AS quote_id
    FROM bars
    UNION ALL
    SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, 'inserted', quote_id
    FROM equity_quotes
)
SELECT * EXCLUDE (quote_id), count(*) OVER (PARTITION BY symbol, trade_date) - 1 AS skipped_rows FROM offers
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id NULLS FIRST) = 1

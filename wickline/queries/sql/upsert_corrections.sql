WITH {{quotes}},
{{bars}},
incoming AS (
    SELECT symbol, trade_date, struct_pack(open_price, high_price, low_price, close_price, volume) AS fresh
    FROM equity_quotes QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id DESC) = 1
),
held AS (
    SELECT symbol, trade_date, struct_pack(open_price, high_price, low_price, close_price, volume) AS kept FROM bars
)
SELECT symbol, trade_date, unnest(coalesce(fresh, kept)),
    CASE WHEN kept IS NULL THEN 'inserted' WHEN fresh IS NOT NULL AND fresh IS DISTINCT FROM kept THEN 'updated'
        ELSE 'unchanged' END AS action,
    kept.close_price AS old_close
FROM held FULL JOIN incoming USING (symbol, trade_date)

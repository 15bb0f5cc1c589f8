WITH {{quotes}},
{{bars}},
updated AS (
    SELECT * FROM (FROM bars UNION ALL BY NAME FROM equity_quotes)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id DESC NULLS LAST) = 1
),
candles AS (
    SELECT *, [edition, symbol] AS history, trade_date AS moment
    FROM (SELECT *, 'old' AS edition FROM bars UNION ALL BY NAME SELECT *, 'new' AS edition FROM updated)
),
{{signals}}
SELECT symbol, trade_date, if(a.detected IS NULL, 'added', 'relabelled') AS change,
    a.detected AS old_patterns, b.detected AS new_patterns
FROM (FROM labels WHERE edition = 'new') b LEFT JOIN (FROM labels WHERE edition = 'old') a USING (symbol, trade_date)
WHERE a.detected IS DISTINCT FROM b.detected

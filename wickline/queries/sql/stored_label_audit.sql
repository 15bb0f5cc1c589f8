WITH {{tagged}},
candles AS (SELECT *, symbol AS history, trade_date AS moment FROM tagged),
{{signals}},
compared AS (SELECT *, list_contains(names, pattern_name) AS marked, signal != 0 AS shown FROM verdicts)
SELECT symbol, pattern_name, count(*) FILTER (marked AND shown) AS agreed, count(*) FILTER (NOT shown) AS stored_only,
    count(*) FILTER (NOT marked) AS detected_only, min(trade_date) FILTER (marked != shown) AS first_mismatch
FROM compared WHERE marked OR shown GROUP BY ALL

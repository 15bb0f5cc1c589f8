WITH {{bars}},
settings AS (SELECT lookback, unnest([5, 10, 20]) AS limit_percent FROM unnest([5, 10, 20]) AS lengths(lookback)),
tried AS (
    SELECT *, sum(high_price - low_price) OVER (
        PARTITION BY symbol, lookback ORDER BY i ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING) AS ranges
    FROM (SELECT *, unnest([5, 10, 20]) AS lookback FROM bars) QUALIFY i >= lookback
),
judged AS (
    SELECT *, abs(close_price - open_price)::DECIMAL(30, 4) * 100 * lookback <= ranges * limit_percent AS is_doji
    FROM settings LEFT JOIN tried USING (lookback)
)
SELECT lookback, limit_percent, count(symbol) AS eligible_bars, count(*) FILTER (is_doji) AS match_count,
    count(DISTINCT symbol) FILTER (is_doji) AS symbol_count
FROM judged GROUP BY ALL

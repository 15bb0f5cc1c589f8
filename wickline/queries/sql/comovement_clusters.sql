WITH RECURSIVE {{bars}},
changes AS (
    SELECT symbol, trade_date,
        close_price::DOUBLE / lag(close_price::DOUBLE) OVER (PARTITION BY symbol ORDER BY i) - 1 AS change
    FROM bars QUALIFY change IS NOT NULL
),
links AS (
    SELECT a.symbol, b.symbol AS other FROM changes a JOIN changes b USING (trade_date) WHERE a.symbol != b.symbol
    GROUP BY ALL HAVING count(*) >= 60 AND corr(a.change, b.change) BETWEEN 0.4 AND 2
),
reach AS (
    SELECT symbol, symbol AS member FROM bars
    UNION
    SELECT reach.symbol, other FROM reach JOIN links ON links.symbol = member
)
SELECT symbol, min(member) AS cluster_symbol, count(*) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol

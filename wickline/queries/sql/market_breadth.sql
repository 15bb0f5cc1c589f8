WITH {{history_signals}},
days AS (
    SELECT trade_date, count(*) AS symbol_count, count(*) FILTER (c > p.c) AS advancers,
        count(*) FILTER (c < p.c) AS decliners, count(*) FILTER (len(bullish) > 0) AS bullish_symbols,
        count(*) FILTER (len(bearish) > 0) AS bearish_symbols
    FROM labels GROUP BY ALL
)
SELECT *, (sum(bullish_symbols - bearish_symbols) OVER (ORDER BY trade_date))::BIGINT AS running_net FROM days

WITH {{history_signals}}
SELECT symbol, pattern_name, bool_or(signal > 0) AS has_bullish, bool_or(signal < 0) AS has_bearish,
    count(*) FILTER (signal > 0) AS bullish_count, count(*) FILTER (signal < 0) AS bearish_count
FROM verdicts GROUP BY ALL

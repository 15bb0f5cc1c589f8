WITH {{history_signals}},
trends AS (
    SELECT symbol, i, lead(close_price) OVER w AS next_close,
        4 * sum(close_price) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
            - sum(close_price) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS trend,
        avg(volume) OVER (w ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS mean_volume
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY i)
)
SELECT symbol, trade_date, pattern_name, direction, volume / mean_volume AS volume_ratio,
    if(signal > 0, next_close > c, next_close < c) AS confirmed
FROM matches JOIN trends USING (symbol, i)
WHERE i >= 20 AND mean_volume > 0 AND volume > mean_volume AND if(signal > 0, trend < 0, trend > 0)

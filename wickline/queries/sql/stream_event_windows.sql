WITH {{surrounding}}
SELECT w.symbol, event_date, featured AS patterns, min(bar_date) AS window_start, max(bar_date) AS window_end,
    count(*)::INT AS window_bars, max(w.high_price) AS window_high, min(w.low_price) AS window_low
FROM surrounding w JOIN tagged e ON e.symbol = w.symbol AND e.trade_date = event_date
WHERE len(featured) > 0 GROUP BY ALL HAVING max(rel_pos) = 4

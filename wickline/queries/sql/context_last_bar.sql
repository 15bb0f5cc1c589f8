WITH {{surrounding}}
SELECT symbol, event_date, event_close, bar_date AS last_date, pos AS last_pos, rel_pos AS bars_after,
    open_price, high_price, low_price, close_price, volume
FROM surrounding QUALIFY pos = max(pos) OVER (PARTITION BY symbol, event_date)

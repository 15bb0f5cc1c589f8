WITH {{history_signals}},
totals AS (
    SELECT symbol, trade_date, sum(close_price) OVER (w ROWS 4 PRECEDING) AS fast,
        sum(close_price) OVER (w ROWS 19 PRECEDING) AS slow
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY i) QUALIFY i >= 19
),
crossings AS (
    SELECT symbol, trade_date, if(4 * fast > slow, 'bullish', 'bearish') AS direction,
        fast::DOUBLE / 5 AS sma5, slow::DOUBLE / 20 AS sma20
    FROM totals WHERE 4 * fast != slow
    QUALIFY direction != lag(direction) OVER (PARTITION BY symbol ORDER BY trade_date)
)
SELECT *, (
    SELECT max(m.trade_date) FROM matches m
    WHERE m.symbol = x.symbol AND m.direction = x.direction AND m.trade_date <= x.trade_date
) AS last_signal_date
FROM crossings x

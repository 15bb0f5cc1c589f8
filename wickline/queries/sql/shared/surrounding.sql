{{tagged}},
surrounding AS (
    SELECT e.symbol, e.trade_date AS event_date, e.close_price AS event_close, b.i - greatest(e.i - 20, 0) AS pos,
        b.i - e.i AS rel_pos, b.trade_date AS bar_date, b.open_price, b.high_price, b.low_price, b.close_price, b.volume
    FROM tagged e JOIN tagged b ON b.symbol = e.symbol AND b.i BETWEEN e.i - 20 AND e.i + 4
    WHERE len(e.names) > 0
)

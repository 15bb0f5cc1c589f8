WITH {{bars}},
candles AS (
    SELECT symbol AS history, trade_date - (isodow(trade_date) - 1)::INT AS moment,
        first(open_price ORDER BY trade_date) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        last(close_price ORDER BY trade_date) AS close_price, sum(volume)::BIGINT AS volume, count(*)::INT AS bar_count
    FROM bars GROUP BY ALL
),
{{signals}}
SELECT history AS symbol, moment AS week_start, open_price, high_price, low_price, close_price, volume, bar_count,
    detected AS patterns
FROM labels

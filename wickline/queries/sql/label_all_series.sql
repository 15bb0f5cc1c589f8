WITH {{quotes}},
candles AS (
    SELECT *, [symbol, series] AS history, trade_date AS moment FROM listed_quotes
    QUALIFY row_number() OVER (PARTITION BY symbol, series, trade_date ORDER BY quote_id) = 1
),
{{signals}}
SELECT symbol, series, trade_date, earlier AS bar_ordinal, close_price, detected AS patterns
FROM labels WHERE len(detected) > 0

WITH {{quotes}},
{{bars}},
candles AS (
    SELECT *, symbol AS history, trade_date AS moment FROM (FROM bars UNION ALL BY NAME FROM equity_quotes)
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY quote_id NULLS FIRST) = 1
),
{{signals}}
SELECT symbol, trade_date, if(quote_id IS NULL, 'history', 'feed') AS origin, close_price, detected AS patterns,
    min(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date ROWS 20 PRECEDING) AS window_start,
    least(earlier, 20) + 1 AS window_bars,
    symbol || '_' || trade_date || '_' || array_to_string(detected, '_') || '.png' AS image_name
FROM labels QUALIFY len(detected) > 0

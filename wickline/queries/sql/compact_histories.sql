WITH {{bars}}
SELECT lower(symbol) AS symbol_key, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume,
    row_number() OVER (PARTITION BY lower(symbol) ORDER BY trade_date, symbol) AS line_number,
    count(DISTINCT greatest(trade_date, DATE '2024-01-07')) OVER (PARTITION BY lower(symbol)) AS parts_before
FROM bars

WITH {{tagged}}
SELECT symbol, series, trade_date, open_price, high_price, low_price, close_price, volume, names AS patterns
FROM tagged WHERE len(names) > 0

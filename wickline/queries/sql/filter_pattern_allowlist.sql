WITH {{tagged}}
SELECT symbol, trade_date, featured AS patterns FROM tagged WHERE len(featured) > 0

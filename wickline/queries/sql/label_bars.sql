WITH {{history_signals}}
SELECT symbol, series, trade_date, open_price, high_price, low_price, close_price, volume, detected AS patterns
FROM labels

WITH {{history_signals}}
SELECT symbol, series, trade_date, open_price, high_price, low_price, close_price, volume
FROM bars WHERE symbol IN (SELECT symbol FROM matches)

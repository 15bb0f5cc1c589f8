WITH {{history_signals}}
SELECT symbol, trade_date, detected AS patterns FROM labels

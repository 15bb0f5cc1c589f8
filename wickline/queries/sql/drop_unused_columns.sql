SELECT * EXCLUDE (prev_close, last_price, avg_price, turnover_lacs, no_of_trades, deliv_qty, deliv_per)
FROM daily_quotes

WITH {{history_signals}}
SELECT symbol, trade_date, bullish, bearish FROM labels WHERE len(detected) > 0

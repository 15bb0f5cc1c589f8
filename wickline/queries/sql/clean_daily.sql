WITH {{quotes}}
SELECT quote_id, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume FROM equity_quotes

WITH {{quotes}}
SELECT quote_id, open_price, high_price, low_price, close_price FROM quotes

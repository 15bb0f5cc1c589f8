WITH {{quotes}}
SELECT 'history' AS origin, row_id AS source_id, * EXCLUDE (row_id) FROM bar_history
UNION ALL
SELECT 'feed', quote_id, symbol, series, trade_date, open_price, high_price, low_price, close_price, volume
FROM equity_quotes

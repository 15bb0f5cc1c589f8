WITH {{bars}}
SELECT * EXCLUDE (row_id, i) FROM bars ORDER BY symbol, trade_date

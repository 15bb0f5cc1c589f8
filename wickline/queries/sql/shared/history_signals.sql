{{bars}},
candles AS (SELECT *, symbol AS history, trade_date AS moment FROM bars),
{{signals}}

WITH {{weighted_bars}},
candles AS (
    SELECT symbol, trade_date, edition, [edition, symbol] AS history, trade_date AS moment,
        COLUMNS('_price$') * if(edition = 'adjusted', weight, 1)
    FROM (SELECT *, unnest(['raw', 'adjusted']) AS edition FROM weighted)
),
{{signals}}
SELECT symbol, trade_date, factor, w.open_price * factor AS adj_open, w.high_price * factor AS adj_high,
    w.low_price * factor AS adj_low, w.close_price * factor AS adj_close,
    a.detected AS raw_patterns, b.detected AS adjusted_patterns
FROM weighted w
JOIN (FROM labels WHERE edition = 'raw') a USING (symbol, trade_date)
JOIN (FROM labels WHERE edition = 'adjusted') b USING (symbol, trade_date)

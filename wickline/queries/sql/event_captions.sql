WITH {{tagged}},
printed AS (SELECT symbol, trade_date, names, featured, round(COLUMNS('_price$'), 2)::TEXT FROM tagged)
SELECT symbol, trade_date, 'Patterns: ' || array_to_string(names, ', ') || ' on ' || trade_date AS title,
    concat_ws(chr(10), 'Open: ' || open_price, 'Low: ' || low_price, 'Close: ' || close_price) AS caption,
    CASE WHEN len(featured) > 0 THEN concat_ws(chr(10), 'SYMBOL: ' || symbol, 'DATE: ' || trade_date,
        'OPEN: ' || open_price, 'HIGH: ' || high_price, 'LOW: ' || low_price, 'CLOSE: ' || close_price,
        'PATTERNS: ' || array_to_string(featured, ', ')) END AS panel
FROM printed WHERE len(names) > 0

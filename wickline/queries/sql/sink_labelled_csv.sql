-- Reading a file back trims its cells, and a negative volume is no count.
WITH {{tagged}}
SELECT nullif(regexp_replace(COLUMNS(['symbol', 'series']), {{padding}}, '', 'g'), ''), trade_date,
    open_price, high_price, low_price, close_price, CASE WHEN volume >= 0 THEN volume END AS volume,
    '[' || array_to_string(list_transform(names, lambda name: to_json(name)::TEXT), ', ') || ']' AS patterns_json
FROM tagged

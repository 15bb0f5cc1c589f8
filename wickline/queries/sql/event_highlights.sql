WITH {{tagged}}
SELECT symbol, trade_date, pattern_pos, upper(name) AS label, least(i, 20) AS x, (x - 0.4)::DOUBLE AS box_x,
    low_price::DOUBLE AS box_y, 0.8::DOUBLE AS box_width, (high_price - low_price)::DOUBLE AS box_height,
    if(name = 'ShootingStar', '*', 'd') AS marker, close_price::DOUBLE AS marker_y, x::DOUBLE + 1.5 AS text_x,
    (high_price::DECIMAL(30, 4) * 1.08)::DOUBLE AS text_y, (high_price::DECIMAL(30, 4) * 1.02)::DOUBLE AS arrow_y
FROM (SELECT *, unnest(featured) AS name, (generate_subscripts(featured, 1) - 1)::INT AS pattern_pos FROM tagged)

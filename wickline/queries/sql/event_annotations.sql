WITH {{tagged}},
stacked AS (
    SELECT *, high_price::DECIMAL(20, 4) AS h, h - low_price AS r,
        (h + low_price) * 0.5 + 0.3 * pattern_pos * r AS centre
    FROM tagged_names
)
SELECT symbol, trade_date, pattern_pos, pattern_name, least(i, 20) AS x, centre::DOUBLE AS y, 0.5::DOUBLE AS width,
    (0.5 * r)::DOUBLE AS height, (x + 0.9)::DOUBLE AS text_x, (centre + 0.3 * r)::DOUBLE AS text_y,
    (x + 0.1)::DOUBLE AS caption_x, (h + 2)::DOUBLE AS caption_y, open_price, low_price, close_price
FROM stacked

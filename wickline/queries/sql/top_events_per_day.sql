WITH {{tagged}}
SELECT trade_date,
    row_number() OVER (PARTITION BY trade_date ORDER BY close_price::DECIMAL(38, 4) * volume DESC, row_id)::INT
        AS day_rank,
    symbol, names AS patterns, (close_price::DECIMAL(38, 4) * volume)::DOUBLE AS traded_value
FROM tagged WHERE len(names) > 0 AND volume > 0 QUALIFY day_rank <= 10

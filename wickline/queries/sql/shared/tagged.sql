tagged AS (
    SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY trade_date) - 1)::INT AS i,
        list_filter(names, lambda name: list_contains({{featured}}, name)) AS featured
    FROM (
        SELECT *, {{names}} AS names FROM tagged_bars
        WHERE symbol IS NOT NULL
            AND trade_date IS NOT NULL AND open_price > 0 AND high_price > 0 AND low_price > 0 AND close_price > 0
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY row_id) = 1
    )
),
tagged_names AS (
    SELECT *, unnest(names) AS pattern_name, (generate_subscripts(names, 1) - 1)::INT AS pattern_pos FROM tagged
),
tagged_events AS (SELECT DISTINCT symbol, trade_date, i, pattern_name FROM tagged_names)

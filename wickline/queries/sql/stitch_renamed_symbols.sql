WITH RECURSIVE {{bars}},
renames AS (
    SELECT *, lag(effective_date) OVER (PARTITION BY symbol ORDER BY effective_date) AS prior_date
    FROM (
        SELECT * FROM corporate_actions
        WHERE action_type = 'RENAME' AND effective_date IS NOT NULL AND new_symbol IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, effective_date ORDER BY action_id DESC) = 1
    )
),
walk AS (
    SELECT row_id, symbol AS name, trade_date AS day, 0 AS moves FROM bars
    UNION ALL
    SELECT row_id, new_symbol, effective_date, moves + 1
    FROM walk JOIN renames ON symbol = name AND effective_date > day AND coalesce(prior_date <= day, true)
),
ends AS (SELECT row_id, arg_max(name, moves) AS current_symbol, max(moves) AS rename_count FROM walk GROUP BY ALL)
SELECT symbol, trade_date, current_symbol, rename_count,
    (row_number() OVER (PARTITION BY current_symbol ORDER BY trade_date, row_id) - 1)::INT AS stitched_ordinal
FROM bars JOIN ends USING (row_id)

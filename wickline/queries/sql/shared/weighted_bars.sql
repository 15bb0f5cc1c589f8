{{bars}},
splits AS (
    SELECT * FROM corporate_actions
    WHERE action_type = 'SPLIT' AND effective_date IS NOT NULL AND old_shares > 0 AND new_shares > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, effective_date ORDER BY action_id DESC) = 1
),
weighted AS (
    SELECT symbol, trade_date, open_price, high_price, low_price, close_price,
        coalesce(product(old_shares / new_shares) FILTER (effective_date > trade_date), 1) AS factor,
        coalesce(product(if(effective_date > trade_date, old_shares, new_shares)), 1)::DECIMAL(19, 0) AS weight
    FROM bars LEFT JOIN splits USING (symbol) GROUP BY ALL
)

WITH RECURSIVE {{tagged}},
linked AS (
    SELECT *, min(i) OVER (w RANGE BETWEEN 21 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_i,
        count(*) OVER (w RANGE BETWEEN 1 FOLLOWING AND 20 FOLLOWING)::INT AS skipped_after,
        row_number() OVER w = 1 AS is_first
    FROM tagged_events WINDOW w AS (PARTITION BY symbol, pattern_name ORDER BY i)
),
kept AS (
    SELECT *, 1 AS kept_no FROM linked WHERE is_first
    UNION ALL
    SELECT e.*, kept_no + 1
    FROM kept k JOIN linked e ON e.symbol = k.symbol AND e.pattern_name = k.pattern_name AND e.i = k.next_i
)
SELECT symbol, pattern_name, trade_date, kept_no, skipped_after FROM kept

WITH {{tagged}},
pairs AS (
    SELECT bar_lag, list_distinct(a.names) AS firsts, list_distinct(b.names) AS seconds
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS bar_lag FROM tagged) a
    JOIN tagged b ON b.symbol = a.symbol AND b.i = a.i + bar_lag
),
by_first AS (SELECT bar_lag, unnest(firsts) AS first_name, seconds FROM pairs),
by_second AS (SELECT bar_lag, unnest(seconds) AS second_name FROM pairs),
by_both AS (SELECT bar_lag, first_name, unnest(seconds) AS second_name FROM by_first)
SELECT bar_lag, first_name, second_name, pair_count, pair_count * n / (a * b) AS lift
FROM (SELECT *, count(*) AS pair_count FROM by_both GROUP BY ALL)
JOIN (SELECT bar_lag, first_name, count(*) AS a FROM by_first GROUP BY ALL) USING (bar_lag, first_name)
JOIN (SELECT bar_lag, second_name, count(*) AS b FROM by_second GROUP BY ALL) USING (bar_lag, second_name)
JOIN (SELECT bar_lag, count(*) AS n FROM pairs GROUP BY ALL) USING (bar_lag)
WHERE bar_lag > 0 OR first_name != second_name

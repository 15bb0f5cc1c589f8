WITH {{weighted_bars}},
candles AS (
    SELECT symbol, trade_date, symbol AS history, trade_date AS moment, COLUMNS('_price$') * weight FROM weighted
    WHERE open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
),
{{signals}},
held AS (
    SELECT pattern_name, signal, bar.trade_date, bar.c::DOUBLE / if(bar_no = 1, bar.o, bar.p.c)::DOUBLE AS ratio
    FROM (SELECT symbol, earlier, pattern_name, signal, unnest([1, 2, 3, 4]) AS bar_no FROM matches) opened
    JOIN lagged bar ON bar.symbol = opened.symbol AND bar.earlier = opened.earlier + bar_no
),
daily AS (
    SELECT pattern_name, trade_date, count(ratio) AS position_count,
        coalesce(avg(if(signal < 0, greatest(2 - ratio, 0), ratio)), 1) AS day_growth
    FROM (SELECT DISTINCT trade_date, pattern_name FROM verdicts) LEFT JOIN held USING (pattern_name, trade_date)
    GROUP BY ALL
),
curves AS (SELECT *, product(day_growth) OVER (PARTITION BY pattern_name ORDER BY trade_date) AS equity FROM daily)
SELECT *, greatest(max(equity) OVER (PARTITION BY pattern_name ORDER BY trade_date), 1) AS peak_equity FROM curves

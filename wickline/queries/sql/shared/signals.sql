-- Needs candles: the four prices, the history that each belongs to and its moment in that history.
sized AS (
    SELECT *, abs(c - o) AS body, h - l AS rng, greatest(o, c) AS top, least(o, c) AS bot,
        h - greatest(o, c) AS ush, least(o, c) - l AS lsh, CASE WHEN c >= o THEN 1 ELSE -1 END AS col
    FROM (
        SELECT *, open_price::DECIMAL(37, 4) AS o, high_price::DECIMAL(37, 4) AS h,
            low_price::DECIMAL(37, 4) AS l, close_price::DECIMAL(37, 4) AS c
        FROM candles
    )
),
summed AS (
    SELECT *, (row_number() OVER w - 1)::INT AS earlier,
        sum(body) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS sb,
        sum(rng) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS sr,
        sum(rng) OVER (w ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS sf
    FROM sized WINDOW w AS (PARTITION BY history ORDER BY moment)
),
lagged AS (
    SELECT *, lag(struct_pack(o, h, l, c, body, top, bot, col, sb, sr)) OVER w AS p,
        lag(struct_pack(h, l, c, body, col, sb), 2) OVER w AS pp
    FROM summed WINDOW w AS (PARTITION BY history ORDER BY moment)
),
signals AS (
    SELECT *,
        if(earlier >= 2 AND (col = 1 AND p.col = -1 AND c > p.o AND o < p.c
            OR col = -1 AND p.col = 1 AND o > p.c AND c < p.o), 100 * col, 0) AS engulfing,
        if(earlier >= 11 AND 10 * body < sb AND lsh > body AND 100 * ush < sr AND 25 * (bot - p.l) <= sf,
            100, 0) AS hammer,
        if(earlier >= 11 AND 10 * body < sb AND ush > body AND 100 * lsh < sr AND top < p.bot,
            100, 0) AS inverted_hammer,
        if(earlier >= 11 AND 10 * body < sb AND ush > body AND 100 * lsh < sr AND bot > p.top,
            -100, 0) AS shooting_star,
        if(earlier >= 10 AND 100 * body <= sr, 100, 0) AS doji,
        if(earlier >= 10 AND 100 * body <= sr AND 100 * ush < sr AND 100 * lsh > sr, 100, 0) AS dragonfly_doji,
        if(earlier >= 10 AND 100 * body <= sr AND 100 * lsh < sr AND 100 * ush > sr, 100, 0) AS gravestone_doji,
        if(earlier >= 11 AND p.col = -1 AND 10 * p.body > p.sb AND col = 1 AND 10 * body > sb
            AND o < p.l AND c < p.o AND 2 * (c - p.c) > p.body, 100, 0) AS piercing_line,
        if(earlier >= 11 AND p.col = 1 AND 10 * p.body > p.sb AND col = -1
            AND o > p.h AND c > p.o AND 2 * (p.c - c) > p.body, -100, 0) AS dark_cloud_cover,
        if(earlier >= 10 AND 10 * body < sb AND ush > body AND lsh > body, 100 * col, 0) AS spinning_top,
        if(earlier >= 10 AND 10 * body > sb AND 100 * ush < sr AND 100 * lsh < sr, 100 * col, 0) AS marubozu,
        if(earlier >= 12 AND 10 * pp.body > pp.sb AND 100 * p.body <= p.sr AND 10 * body > sb
            AND (pp.col = 1 AND col = -1 AND 10 * (pp.c - c) > 3 * pp.body AND p.l > pp.h AND h < p.l
                OR pp.col = -1 AND col = 1 AND 10 * (c - pp.c) > 3 * pp.body AND p.h < pp.l AND l > p.h),
            100 * col, 0) AS abandoned_baby,
        if(earlier >= 11 AND p.col = -col AND 10 * p.body > p.sb AND 10 * body > sb AND 100 * abs(c - p.c) <= sf,
            100 * col, 0) AS counterattack,
        if(earlier >= 11 AND 10 * body < sb AND lsh > body AND 100 * ush < sr AND 25 * (p.h - bot) <= sf,
            -100, 0) AS hanging_man
    FROM lagged
),
labels AS (
    SELECT *, list_filter(all_names, lambda name, n: all_signals[n] != 0) AS detected,
        list_filter(all_names, lambda name, n: all_signals[n] > 0) AS bullish,
        list_filter(all_names, lambda name, n: all_signals[n] < 0) AS bearish
    FROM (
        SELECT *, {{pattern_order}} AS all_names,
            [engulfing, hammer, inverted_hammer, shooting_star, doji, dragonfly_doji, gravestone_doji, piercing_line,
             dark_cloud_cover, spinning_top, marubozu, abandoned_baby, counterattack, hanging_man] AS all_signals
        FROM signals
    )
),
verdicts AS (SELECT *, unnest(all_names) AS pattern_name, unnest(all_signals) AS signal FROM labels),
matches AS (SELECT *, if(signal > 0, 'bullish', 'bearish') AS direction FROM verdicts WHERE signal != 0)

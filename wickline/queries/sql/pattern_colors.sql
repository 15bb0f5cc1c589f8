WITH {{tagged}},
palette(pattern_name, chart_color, detail_color) AS (
    VALUES ('Engulfing', 'blue', '#2980b9'), ('Hammer', 'lightgreen', '#27ae60'),
        ('InvertedHammer', 'lightcoral', '#8e44ad'), ('ShootingStar', 'darkred', '#c0392b'),
        ('Doji', 'green', '#f1c40f'), ('DragonflyDoji', 'cyan', NULL), ('GravestoneDoji', 'orange', NULL),
        ('PiercingLine', 'lime', '#2ecc71'), ('DarkCloudCover', 'darkorange', '#e74c3c'), ('SpinningTop', 'red', NULL),
        ('Marubozu', 'purple', NULL), ('AbandonedBaby', 'pink', NULL), ('CounterAttack', 'brown', NULL),
        ('HangingMan', 'gray', NULL)
)
SELECT symbol, trade_date, pattern_pos, pattern_name, coalesce(chart_color, 'black') AS chart_color,
    coalesce(detail_color, '#7f8c8d') AS detail_color
FROM tagged_names LEFT JOIN palette USING (pattern_name)

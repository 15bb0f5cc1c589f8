WITH {{tagged}}
SELECT symbol, trade_date,
    symbol || '_' || trade_date || '_' || replace(array_to_string(names, '_'), ' ', '_') || '.png' AS chart_image,
    CASE WHEN len(featured) > 0
        THEN symbol || '_' || strftime(trade_date, '%Y%m%d') || '_' || array_to_string(featured, '_') || '.png'
    END AS detail_image
FROM tagged WHERE len(names) > 0

WITH {{tagged}}
SELECT symbol, series, trade_date, open_price, high_price, low_price, close_price, volume, names AS patterns,
    CASE WHEN len(featured) = 0 THEN pattern_image ELSE
        'pattern_images/' || symbol || '_' || strftime(trade_date, '%Y%m%d') || '_' || array_to_string(featured, '_')
            || '.png'
    END AS pattern_image
FROM tagged

WITH {{quotes}}
SELECT symbol, series, count(*) AS bar_count,
    list(struct_pack(trade_date, open_price, high_price, low_price, close_price, volume) ORDER BY trade_date, quote_id)
        AS bars
FROM listed_quotes GROUP BY ALL

SELECT row_id, strftime(trade_date, '%d-%m-%Y') AS day_first, strftime(trade_date, '%Y-%m-%d') AS iso,
    strftime(trade_date, '%Y%m%d') AS compact
FROM bar_history

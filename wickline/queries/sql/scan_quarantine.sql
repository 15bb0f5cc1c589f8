WITH {{quotes}}
SELECT quote_id, raw.source_file, unnest(CASE
    WHEN q.symbol IS NULL THEN {'reason': 'no_symbol', 'raw_value': raw.symbol}
    WHEN q.trade_date IS NULL THEN {'reason': 'bad_date', 'raw_value': raw.date1}
    WHEN q.open_price IS NULL THEN {'reason': 'bad_open', 'raw_value': raw.open_price}
    WHEN q.high_price IS NULL THEN {'reason': 'bad_high', 'raw_value': raw.high_price}
    WHEN q.low_price IS NULL THEN {'reason': 'bad_low', 'raw_value': raw.low_price}
    ELSE {'reason': 'bad_close', 'raw_value': raw.close_price} END)
FROM quotes q JOIN daily_quotes raw USING (quote_id) WHERE NOT is_valid

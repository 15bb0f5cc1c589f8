WITH {{history_signals}},
active AS (SELECT * FROM bars WHERE trade_date = (SELECT max(trade_date) FROM bars))
SELECT symbol, pattern_name, m.trade_date AS signal_date, signal, a.i - m.i AS bars_ago,
    m.close_price AS signal_close, a.close_price AS last_close
FROM matches m JOIN active a USING (symbol) WHERE a.i - m.i < 5
QUALIFY row_number() OVER (PARTITION BY symbol, pattern_name ORDER BY m.i DESC) = 1

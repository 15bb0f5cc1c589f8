-- Every history is labelled whole, as it was known after each of its deliveries.
WITH {{quotes}},
candles AS (
    SELECT symbol, trade_date, known_from, open_price, high_price, low_price, close_price,
        (symbol, known_from) AS history, trade_date AS moment
    FROM equity_quotes JOIN (SELECT DISTINCT symbol, landed_at AS known_from FROM equity_quotes) USING (symbol)
    WHERE landed_at <= known_from
    QUALIFY row_number() OVER (PARTITION BY symbol, known_from, trade_date ORDER BY quote_id DESC) = 1
),
{{signals}},
changes AS (
    SELECT symbol, trade_date, known_from, bullish, bearish FROM labels
    QUALIFY all_signals IS DISTINCT FROM lag(all_signals) OVER (PARTITION BY symbol, trade_date ORDER BY known_from)
)
SELECT symbol, trade_date, known_from,
    lead(known_from) OVER (PARTITION BY symbol, trade_date ORDER BY known_from) AS known_to, bullish, bearish
FROM changes

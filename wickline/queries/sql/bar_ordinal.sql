WITH {{bars}}
SELECT symbol, trade_date, i AS bar_ordinal FROM bars

WITH {{history_signals}}
SELECT symbol, trade_date, marubozu AS signal FROM signals WHERE marubozu != 0

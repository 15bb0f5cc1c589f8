WITH {{history_signals}}
SELECT symbol, trade_date, dark_cloud_cover AS signal FROM signals WHERE dark_cloud_cover != 0

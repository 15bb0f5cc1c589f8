SELECT row_id, {{names}} AS patterns FROM tagged_bars

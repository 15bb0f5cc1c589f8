WITH {{surrounding}}
SELECT * EXCLUDE (event_close) FROM surrounding

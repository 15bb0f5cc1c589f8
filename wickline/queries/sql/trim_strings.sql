WITH {{quotes}}
SELECT * FROM trimmed_quotes

WITH {{quotes}}
SELECT * FROM trimmed_quotes WHERE series = 'EQ'

-- Needs texts: file_id, file_text, the required column names, and the shape and format of the dates.
text_lines AS (
    SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*') THEN list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
            lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        ) END AS written,
        list_transform(written, lambda cell: nullif(regexp_replace(cell, {{padding}}, '', 'g'), '')) AS cells
    FROM (
        SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS parts FROM texts)
    )
    WHERE line != ''
),
files AS (
    SELECT texts.* EXCLUDE (file_text), list_transform(cells, lambda cell: lower(cell)) AS header,
        coalesce(list_has_all(header, required), false) AS readable
    FROM texts LEFT JOIN (SELECT * FROM text_lines WHERE is_header) USING (file_id)
),
line_cells AS (
    SELECT files.*, line_no, coalesce(len(cells) != len(header), true) AS malformed,
        list_transform(bar_columns, lambda name: cells[list_position(header, name)]) AS bar,
        cells[list_position(header, 'patterns')] AS patterns
    FROM files JOIN text_lines USING (file_id) WHERE readable AND NOT is_header
),
typed_lines AS (
    SELECT *, bar[1] AS symbol, bar[2] AS series,
        CASE WHEN regexp_full_match(bar[3], date_shape) THEN CASE date_format
            WHEN 'exchange' THEN try_strptime(bar[3], '%d-%b-%Y')
            WHEN 'day first' THEN try_strptime(bar[3], '%d-%m-%Y')
            ELSE try_strptime(bar[3], '%Y-%m-%d') END::DATE END AS trade_date,
        list_transform(bar[4:7], lambda cell: CASE WHEN regexp_full_match(cell, '[0-9]{1,14}(\.[0-9]{1,4})?')
            THEN nullif(TRY_CAST(cell AS DECIMAL(18, 4)), 0) END) AS prices,
        CASE WHEN regexp_full_match(bar[8], '[0-9]{1,18}') THEN TRY_CAST(bar[8] AS BIGINT) END AS volume
    FROM line_cells
),
lines AS (
    SELECT *, prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price, prices[4] AS close_price,
        NOT malformed AND trade_date IS NOT NULL AND list_count(prices) = 4
            AND (symbol IS NOT NULL OR date_format != 'exchange') AS is_valid
    FROM typed_lines
),
file_bars AS (
    SELECT *, (row_number() OVER (PARTITION BY file_id ORDER BY trade_date) - 1)::INT AS i, {{names}} AS names
    FROM (
        SELECT * FROM lines WHERE is_valid
        QUALIFY row_number() OVER (PARTITION BY file_id, trade_date ORDER BY line_no) = 1
    )
)

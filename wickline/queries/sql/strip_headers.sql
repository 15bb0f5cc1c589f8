WITH {{downloads}}
SELECT download_id, (generate_subscripts(written, 1) - 1)::INT AS column_pos, unnest(written) AS written,
    unnest(cells) AS stripped
FROM text_lines JOIN texts USING (file_id) WHERE is_header

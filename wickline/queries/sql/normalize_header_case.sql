WITH {{bar_files}}
SELECT file_id AS file_path, (generate_subscripts(written, 1) - 1)::INT AS column_pos, unnest(written) AS written,
    lower(unnest(cells)) AS column_name
FROM text_lines WHERE is_header

CASE WHEN json_valid(patterns) THEN
    list_transform(
        list_filter(json_extract(patterns, '$[*]'), lambda e: json_type(e) = 'VARCHAR'),
        lambda e: json_extract_string(e, '$')
    )
ELSE [] END

SELECT row_id,
    '[' || array_to_string(list_transform(names, lambda name: to_json(name)::TEXT), ', ') || ']' AS patterns_json
FROM (SELECT row_id, {{names}} AS names FROM tagged_bars)

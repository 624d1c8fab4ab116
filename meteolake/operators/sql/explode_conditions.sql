SELECT
    doc_id,
    generate_subscripts(weather, 1)::INTEGER - 1 AS condition_position,
    unnest(weather)['main'] AS main,
    unnest(weather)['description'] AS description
FROM history_docs

-- uses: numbered_documents
SELECT
    feed, file_id, doc_position, number * 1000000000 + doc_position AS doc_id, landed_at,
    document ->> '$.location.name' AS name,
    document ->> '$.location.region' AS region,
    document ->> '$.location.country' AS country,
    TRY_CAST(json_extract(document, '$.location.lat')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST(json_extract(document, '$.location.lon')::VARCHAR AS DOUBLE) AS lon,
    document ->> '$.current.last_updated' AS time_text,
    TRY_CAST(json_extract(document, '$.current.temp_c')::VARCHAR AS DOUBLE) AS temperature,
    TRY_CAST(regexp_extract(json_extract(document, '$.current.humidity'), '^-?\d+$') AS INTEGER) AS humidity,
    TRY_CAST(json_extract(document, '$.current.pressure_mb')::VARCHAR AS DOUBLE) AS pressure,
    document ->> '$.current.condition.text' AS condition_text,
    NULL::VARCHAR[] AS descriptions
FROM numbered_documents
WHERE feed = 'current'
UNION ALL
SELECT
    feed, file_id, doc_position, number * 1000000000 + doc_position, landed_at, document ->> 'city_name', NULL, NULL,
    TRY_CAST(json_extract(document, 'lat')::VARCHAR AS DOUBLE),
    TRY_CAST(json_extract(document, 'lon')::VARCHAR AS DOUBLE),
    document ->> 'dt_iso',
    TRY_CAST(document ->> '$.main.temp' AS DOUBLE),
    TRY_CAST(regexp_extract(json_extract(document, '$.main.humidity'), '^-?\d+$') AS BIGINT),
    TRY_CAST(regexp_extract(json_extract(document, '$.main.pressure'), '^-?\d+$') AS BIGINT),
    NULL,
    CASE WHEN json_type(document, 'weather') = 'ARRAY'
        THEN [item ->> 'description' FOR item IN json_extract(document, '$.weather[*]')] END
FROM numbered_documents
WHERE feed = 'history'

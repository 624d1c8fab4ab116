-- The fields of current-feed documents from each origin. `id` is that of the document, response or file.
-- uses: json_documents, judged_responses
WITH texts AS (
    SELECT 'file' AS origin, file_id AS id, document FROM json_documents WHERE feed = 'current'
    UNION ALL
    SELECT 'response', response_id, TRY_CAST(body AS JSON) FROM judged_responses WHERE outcome = 'accepted'
)
SELECT
    origin, id, NULL::TIMESTAMPTZ AS landed_at,
    document ->> '$.location.name' AS name,
    document ->> '$.location.region' AS region,
    document ->> '$.location.country' AS country,
    TRY_CAST(json_extract(document, '$.location.lat')::VARCHAR AS DOUBLE) AS lat,
    TRY_CAST(json_extract(document, '$.location.lon')::VARCHAR AS DOUBLE) AS lon,
    document ->> '$.current.last_updated' AS last_updated,
    TRY_CAST(json_extract(document, '$.current.temp_c')::VARCHAR AS DOUBLE) AS temp_c,
    TRY_CAST(regexp_extract(json_extract(document, '$.current.humidity'), '^-?\d+$') AS INTEGER) AS humidity,
    TRY_CAST(json_extract(document, '$.current.pressure_mb')::VARCHAR AS DOUBLE) AS pressure_mb,
    document ->> '$.current.condition.text' AS condition_text
FROM texts
UNION ALL
SELECT
    'document', doc_id, landed_at, location.name, location.region, location.country, location.lat, location.lon,
    current.last_updated, current.temp_c, current.humidity, current.pressure_mb, current.condition.text
FROM current_docs

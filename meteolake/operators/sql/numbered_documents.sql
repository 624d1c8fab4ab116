-- The documents of the readable archived files, each with its position and its file's number within the feed.
WITH files AS (
    SELECT 'current' AS feed, file_id, landed_at, content FROM current_files
    UNION ALL
    SELECT 'history', file_id, landed_at, content FROM history_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS valid,
        row_number() OVER (PARTITION BY feed ORDER BY file_id) AS number
    FROM files
), listed AS (
    SELECT *, CASE
        WHEN json_type(valid) = 'OBJECT' THEN [valid::JSON]
        WHEN json_type(valid) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(valid, '$[*]'))
            THEN json_extract(valid, '$[*]')
    END AS documents
    FROM parsed
)
SELECT
    feed, file_id, generate_subscripts(documents, 1)::INTEGER - 1 AS doc_position, number, landed_at,
    unnest(documents) AS document
FROM listed

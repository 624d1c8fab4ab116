-- uses: json_documents
WITH documents AS (
    SELECT
        *,
        json_type(document, '$.location') = 'OBJECT' AS has_location,
        json_type(document, '$.current') = 'OBJECT' AS has_current
    FROM json_documents
    WHERE feed = 'current'
), files AS (
    SELECT
        file_id, content,
        CASE
            WHEN count(feed) = 0 THEN 'empty'
            WHEN count(document) = 0 THEN 'malformed'
            WHEN bool_or(has_location OR has_current) THEN 'ok'
            ELSE 'wrong_shape'
        END AS verdict,
        count(feed) AS row_count,
        count(feed) > 0 AS passes_gate,
        count(*) FILTER (has_location AND has_current) AS complete_documents
    FROM current_files LEFT JOIN documents USING (file_id)
    GROUP BY file_id, content
)
SELECT
    * EXCLUDE (content),
    if(verdict = 'ok', nullif(min(file_id) OVER (PARTITION BY content), file_id), NULL) AS copy_of
FROM files

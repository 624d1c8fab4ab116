-- The documents of the archived files. A malformed current-feed file gives one null document.
WITH files AS (
    SELECT 'current' AS feed, file_id, landed_at, content FROM current_files
    UNION ALL
    SELECT 'history', file_id, landed_at, content FROM history_files
), parsed AS (
    SELECT *, CASE WHEN json_valid(content) THEN content END AS valid FROM files
), listed AS (
    SELECT *, CASE
        WHEN regexp_full_match(content, '[ \t\r\n]*') THEN []
        WHEN json_type(valid) = 'OBJECT' THEN [valid::JSON]
        WHEN json_type(valid) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(valid, '$[*]'))
            THEN json_extract(valid, '$[*]')
    END AS documents
    FROM parsed
)
SELECT feed, file_id, landed_at, unnest(coalesce(documents, [NULL])) AS document FROM listed

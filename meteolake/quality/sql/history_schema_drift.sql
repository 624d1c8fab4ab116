WITH RECURSIVE tops AS (
    SELECT file_id, landed_at, TRY_CAST(content AS JSON) AS top FROM history_files
), documents AS (
    SELECT file_id, landed_at, unnest(if(json_type(top) = 'ARRAY', json_extract(top, '$[*]'), [top])) AS value
    FROM tops
), walk AS (
    SELECT file_id, landed_at, NULL::VARCHAR AS path, value FROM documents WHERE json_type(value) = 'OBJECT'
    UNION ALL
    SELECT
        file_id, landed_at,
        if(json_type(value) = 'ARRAY', path || '[]', concat_ws('.', path, unnest(json_keys(value)))),
        unnest(if(json_type(value) = 'ARRAY', json_extract(value, '$[*]'), json_extract(value, '$.*')))
    FROM walk
)
SELECT
    path,
    CASE
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(value))
    END AS kind,
    count(*) AS occurrences, count(DISTINCT file_id) AS files,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM walk
WHERE path IS NOT NULL
GROUP BY ALL

-- uses: delivered_current, history_rows
SELECT 'current' AS feed, * EXCLUDE (landed_at) FROM delivered_current
UNION ALL BY NAME
SELECT
    'history' AS feed,
    * EXCLUDE (origin, landed_at, condition_position)
        RENAME (id AS doc_id, fecha_hora_utc AS fecha_hora_medicion, presion_hpa AS presion_milibares)
FROM history_rows
WHERE origin = 'document'

-- uses: history_hours, history_rows
WITH winners AS (
    SELECT origin, id
    FROM history_hours
    WHERE origin = 'document' AND fecha_hora_utc IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, latitud, longitud, fecha_hora_utc ORDER BY landed_at DESC, id DESC
    ) = 1
)
SELECT id AS doc_id, condition_position, * EXCLUDE (origin, id, landed_at, condition_position)
FROM history_rows SEMI JOIN winners USING (origin, id)

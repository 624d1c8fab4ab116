-- uses: history_hours
WITH sized AS (
    SELECT *, coalesce(len(weather), 0) AS conditions, floor(epoch(fecha_hora_utc) / 3600) AS hour
    FROM history_hours
    WHERE origin = 'document'
)
SELECT
    ciudad, fecha_analisis,
    count(*) AS documents,
    count(*) FILTER (conditions = 0) AS dropped,
    count(*) FILTER (conditions >= 2) AS multiplied,
    sum(conditions)::BIGINT AS silver_rows,
    count(DISTINCT hour) AS hours_received,
    count(DISTINCT hour) - count(DISTINCT hour) FILTER (conditions > 0) AS hours_lost
FROM sized
GROUP BY ALL

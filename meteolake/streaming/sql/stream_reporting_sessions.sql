-- uses: delivered_current
WITH times AS (
    SELECT ciudad, pais, fecha_hora_medicion AS time, count(*) AS deliveries
    FROM delivered_current
    WHERE ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, time > lag(time) OVER (PARTITION BY ciudad, pais ORDER BY time) + INTERVAL 200 MINUTES AS opens
    FROM times
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ciudad, pais ORDER BY time) AS session FROM marked
)
SELECT ciudad, pais, min(time) AS session_start, max(time) AS session_end, sum(deliveries)::BIGINT AS deliveries
FROM numbered
GROUP BY ciudad, pais, session

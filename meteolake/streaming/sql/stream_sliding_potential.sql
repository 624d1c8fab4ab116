-- uses: sound_readings
WITH copies AS (
    SELECT *, (floor(epoch(fecha_hora_medicion) / 21600) - unnest([0, 1, 2, 3])) * 21600 AS start
    FROM sound_readings
    WHERE fuente_dato = 'API' AND fecha_hora_medicion IS NOT NULL
)
SELECT
    ciudad, pais, to_timestamp(start) AS window_start, to_timestamp(start + 86400) AS window_end,
    count(*) AS observations,
    avg(potential) AS mean_potential, min(potential) AS min_potential, max(potential) AS max_potential
FROM copies
GROUP BY ALL

WITH timeline AS (
    SELECT ciudad, pais, fecha_hora_medicion AS time, temperatura_celsius, humedad_porcentaje
    FROM readings
    WHERE fuente_dato = 'API' AND isfinite(temperatura_celsius) AND humedad_porcentaje IS NOT NULL
        AND ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, pais, fecha_hora_medicion
        ORDER BY fecha_procesamiento_pipeline DESC, temperatura_celsius DESC, humedad_porcentaje DESC
    ) = 1
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ciudad, pais ORDER BY time)
        - row_number() OVER (PARTITION BY ciudad, pais, temperatura_celsius, humedad_porcentaje ORDER BY time) AS run
    FROM timeline
)
SELECT
    ciudad, pais, min(time) AS run_start, max(time) AS run_end, count(*) AS run_length,
    temperatura_celsius, humedad_porcentaje
FROM numbered
GROUP BY ciudad, pais, temperatura_celsius, humedad_porcentaje, run
HAVING run_length >= 4 AND run_end >= run_start + INTERVAL 3 HOURS

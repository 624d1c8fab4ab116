-- uses: sound_readings
WITH seen AS (
    SELECT ciudad, pais, fecha_hora_medicion, avg(potential) AS observed
    FROM sound_readings
    WHERE fuente_dato = 'API' AND fecha_hora_medicion IS NOT NULL
    GROUP BY ALL
), issues AS (
    SELECT
        ciudad, pais, fecha_hora_medicion AS predicted_for, fecha_procesamiento_pipeline AS issued_at,
        avg(potential) AS predicted
    FROM sound_readings
    WHERE fuente_dato = 'Model'
    GROUP BY ALL
)
SELECT seen.*, predicted_for, issued_at, predicted, observed - predicted AS difference
FROM seen
LEFT JOIN issues
    ON issues.ciudad = seen.ciudad AND issues.pais = seen.pais AND issued_at <= fecha_hora_medicion
    AND predicted_for BETWEEN fecha_hora_medicion - INTERVAL 3 HOURS AND fecha_hora_medicion
QUALIFY row_number() OVER (
    PARTITION BY seen.ciudad, seen.pais, fecha_hora_medicion ORDER BY predicted_for DESC, issued_at DESC
) = 1

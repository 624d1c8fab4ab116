-- uses: delivered_current, sound_readings
WITH live AS (
    SELECT
        ciudad, pais, to_timestamp(floor(epoch(fecha_hora_medicion) / 3600) * 3600) AS hour_start,
        count(*) AS observations, avg(temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje) AS observed
    FROM delivered_current
    WHERE ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
        AND temperatura_celsius BETWEEN -90 AND 60 AND humedad_porcentaje BETWEEN 0 AND 100
    GROUP BY ALL
), modelled AS (
    SELECT ciudad, pais, hour_start, count(*) AS predictions, avg(potential) AS predicted
    FROM sound_readings
    WHERE fuente_dato = 'Model'
    GROUP BY ALL
)
SELECT
    ciudad, pais, hour_start, observations, coalesce(predictions, 0) AS predictions,
    observed, predicted, observed - predicted AS difference
FROM live LEFT JOIN modelled USING (ciudad, pais, hour_start)

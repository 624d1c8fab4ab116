-- uses: sound_readings, hourly_means
WITH errors AS (
    SELECT
        pais,
        floor((epoch_us(fecha_hora_medicion) - epoch_us(fecha_procesamiento_pipeline)) / 864e8)::INTEGER AS lead_days,
        mean_potential - potential AS miss
    FROM sound_readings JOIN hourly_means USING (ciudad, pais, hour_start)
    WHERE fuente_dato = 'Model'
)
SELECT pais, lead_days, count(*) AS predictions, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse
FROM errors
WHERE lead_days >= 0
GROUP BY ALL

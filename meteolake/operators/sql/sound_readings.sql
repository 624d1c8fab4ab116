-- Readings with a place and plausible measurements, with their potential and UTC hour.
SELECT
    *,
    temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje AS potential,
    to_timestamp(floor(epoch(fecha_hora_medicion) / 3600) * 3600) AS hour_start
FROM readings
WHERE ciudad IS NOT NULL AND pais IS NOT NULL
    AND temperatura_celsius BETWEEN -90 AND 60 AND humedad_porcentaje BETWEEN 0 AND 100

-- The mean observed temperature per station and UTC hour.
-- uses: sound_readings
SELECT ciudad, pais, latitud, longitud, hour_start, avg(temperatura_celsius) AS mean_temperature
FROM sound_readings
WHERE fuente_dato = 'API' AND hour_start IS NOT NULL AND abs(latitud) <= 90 AND abs(longitud) <= 180
GROUP BY ALL

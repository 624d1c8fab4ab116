-- uses: sound_readings
SELECT ciudad, pais, hour_start, count(*) AS observations, avg(potential) AS mean_potential
FROM sound_readings
WHERE fuente_dato = 'API' AND hour_start IS NOT NULL
GROUP BY ALL

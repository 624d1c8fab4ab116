-- uses: sound_readings
WITH errors AS (
    SELECT
        ciudad, pais, fecha_analisis,
        avg(potential) FILTER (fuente_dato = 'API') - avg(potential) FILTER (fuente_dato = 'Model') AS miss
    FROM sound_readings
    WHERE fecha_analisis IS NOT NULL
    GROUP BY ALL
)
SELECT
    ciudad, pais, count(*) AS paired_days, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
    first(fecha_analisis ORDER BY round(abs(miss), 9) DESC, fecha_analisis) AS worst_day
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL

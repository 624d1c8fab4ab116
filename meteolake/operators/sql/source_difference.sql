-- uses: score_readings
SELECT
    ciudad, pais, fecha_analisis,
    avg(potencial_energetico) FILTER (fuente_dato = 'API') AS "API",
    avg(potencial_energetico) FILTER (fuente_dato = 'Model') AS "Model",
    "API" - "Model" AS diferencia_observado_vs_prediccion
FROM score_readings
GROUP BY ciudad, pais, fecha_analisis

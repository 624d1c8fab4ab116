-- uses: score_readings
SELECT ciudad, pais, fecha_analisis, fuente_dato, avg(potencial_energetico) AS promedio_potencial
FROM score_readings
GROUP BY ALL

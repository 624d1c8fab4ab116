-- uses: score_readings
SELECT ciudad, pais, fecha_analisis, descripcion_clima, avg(potencial_energetico) AS promedio_potencial
FROM score_readings
GROUP BY ALL

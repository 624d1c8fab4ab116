-- uses: score_readings
SELECT
    ciudad, pais, fecha_analisis, descripcion_clima,
    count(*) AS row_count,
    count(potencial_energetico) AS scored_count,
    avg(potencial_energetico) AS promedio_potencial
FROM score_readings
GROUP BY ALL

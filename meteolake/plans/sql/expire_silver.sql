-- uses: score_readings
SELECT
    'silver' AS tier, ciudad, pais, fecha_analisis, descripcion_clima, fuente_dato, fecha_hora_medicion,
    1::BIGINT AS row_count, (potencial_energetico IS NOT NULL)::BIGINT AS scored_count,
    potencial_energetico AS promedio_potencial
FROM score_readings
WHERE fecha_analisis IS NULL OR fecha_analisis >= '2024-03-25'
UNION ALL
SELECT
    'archive', ciudad, pais, fecha_analisis, descripcion_clima, fuente_dato, NULL,
    count(*), count(potencial_energetico), avg(potencial_energetico)
FROM score_readings
WHERE fecha_analisis < '2024-03-25'
GROUP BY ciudad, pais, fecha_analisis, descripcion_clima, fuente_dato

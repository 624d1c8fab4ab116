-- uses: daily_potential
SELECT
    descripcion_clima, pais,
    avg(promedio_potencial) AS potencial_promedio_por_clima,
    min(promedio_potencial) AS min_potencial_observado,
    max(promedio_potencial) AS max_potencial_observado,
    pais AS pais_clima
FROM daily_potential
GROUP BY ALL

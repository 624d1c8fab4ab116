-- uses: condition_stats
SELECT descripcion_clima, pais_clima, potencial_promedio_por_clima, min_potencial_observado FROM condition_stats

-- uses: history_rows, match_history_sites
WITH daily AS (
    SELECT
        ciudad, pais, fecha_analisis, descripcion_clima,
        avg(temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje) AS mean
    FROM history_rows
    JOIN (SELECT DISTINCT lat, lon, pais FROM match_history_sites)
        ON lat IS NOT DISTINCT FROM latitud AND lon IS NOT DISTINCT FROM longitud
    WHERE origin = 'document'
    GROUP BY ALL
)
SELECT
    descripcion_clima, pais AS pais_clima,
    avg(mean) AS potencial_promedio_por_clima, min(mean) AS min_potencial_observado
FROM daily
GROUP BY ALL

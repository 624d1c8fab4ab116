-- uses: observations
WITH weighed AS (
    SELECT
        *,
        round(potential, 9) = max(round(potential, 9)) OVER (PARTITION BY ciudad, pais, fecha_analisis) AS is_peak,
        count(descripcion_clima) OVER (PARTITION BY ciudad, pais, fecha_analisis, descripcion_clima) AS frequency
    FROM observations
)
SELECT
    ciudad, pais, fecha_analisis,
    count(*) AS observations,
    min(temperatura_celsius) AS min_temperature,
    max(temperatura_celsius) AS max_temperature,
    avg(temperatura_celsius) AS mean_temperature,
    avg(humedad_porcentaje) AS mean_humidity,
    avg(potential) AS mean_potential,
    min(fecha_hora_medicion) FILTER (is_peak) AS peak_time,
    first(descripcion_clima ORDER BY frequency DESC, descripcion_clima) AS main_condition
FROM weighed
GROUP BY ALL

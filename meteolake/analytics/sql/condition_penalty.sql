-- uses: observations
WITH departures AS (
    SELECT
        *,
        potential - avg(potential) OVER (PARTITION BY ciudad, pais, date_trunc('month', fecha_analisis)) AS departure
    FROM observations
)
SELECT
    pais, descripcion_clima,
    count(*) AS observations,
    count(DISTINCT ciudad) AS places,
    avg(departure) AS mean_departure,
    count(*) FILTER (round(departure, 9) < -5) / count(*) AS drop_share
FROM departures
GROUP BY ALL

-- uses: observations
SELECT
    CASE grouping(pais, region, ciudad)
        WHEN 0 THEN 'city' WHEN 1 THEN 'region' WHEN 3 THEN 'country' ELSE 'world'
    END AS level,
    date_trunc('month', fecha_analisis)::DATE AS month, pais, region, ciudad,
    count(*) AS observations, count(DISTINCT (ciudad, pais)) AS places,
    avg(potential) AS mean_potential, min(potential) AS min_potential, max(potential) AS max_potential
FROM observations
GROUP BY month, ROLLUP (pais, region, ciudad)

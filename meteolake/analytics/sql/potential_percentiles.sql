-- uses: observations
SELECT
    ciudad, pais,
    count(*) AS observations,
    quantile_cont(potential, 0.1) AS p10,
    quantile_cont(potential, 0.5) AS p50,
    quantile_cont(potential, 0.9) AS p90,
    count(*) FILTER (round(potential, 9) > 0) / count(*) AS positive_share
FROM observations
GROUP BY ALL

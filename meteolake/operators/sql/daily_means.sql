-- uses: observations
SELECT ciudad, pais, fecha_analisis, avg(potential) AS mean_potential FROM observations GROUP BY ALL

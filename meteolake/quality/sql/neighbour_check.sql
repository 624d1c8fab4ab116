-- uses: daily_means, neighbouring_places
WITH around AS (
    SELECT pair.ciudad, pair.pais, fecha_analisis, count(*) AS others, median(mean_potential) AS neighbour_median
    FROM neighbouring_places AS pair
    JOIN daily_means ON daily_means.ciudad = other_ciudad AND daily_means.pais = other_pais
    GROUP BY ALL
)
SELECT
    ciudad, pais, fecha_analisis, mean_potential, coalesce(others, 0) AS neighbours, neighbour_median,
    neighbours >= 2 AND round(abs(mean_potential - neighbour_median), 9) > 8 AS suspect
FROM daily_means LEFT JOIN around USING (ciudad, pais, fecha_analisis)

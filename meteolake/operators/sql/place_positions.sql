-- The valid position that each place observes from most often.
-- uses: observations
SELECT ciudad, pais, latitud, longitud
FROM observations
WHERE abs(latitud) <= 90 AND abs(longitud) <= 180
GROUP BY ciudad, pais, latitud, longitud
QUALIFY row_number() OVER (PARTITION BY ciudad, pais ORDER BY count(*) DESC, latitud, longitud) = 1

WITH sites AS (
    SELECT DISTINCT city_name, lat, lon FROM history_docs
), stations AS (
    SELECT ciudad, pais, latitud, longitud, count(*) AS readings
    FROM readings
    WHERE ciudad <> '' AND pais <> '' AND abs(latitud) <= 90 AND abs(longitud) <= 180
    GROUP BY ALL
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(
        sin(radians(latitud - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(longitud - lon) / 2) ** 2
    )) AS km
    FROM sites LEFT JOIN stations ON abs(lat) <= 90 AND abs(lon) <= 180 AND abs(latitud - lat) < 1
), nearest AS (
    SELECT *, round(km * 1000) <= 25000 AS is_near
    FROM measured
    QUALIFY row_number() OVER (
        PARTITION BY city_name, lat, lon ORDER BY round(km * 1000), readings DESC, ciudad, pais, latitud, longitud
    ) = 1
)
SELECT
    city_name, lat, lon,
    if(is_near, ciudad, NULL) AS ciudad, if(is_near, pais, NULL) AS pais, if(is_near, km, NULL) AS distance_km
FROM nearest

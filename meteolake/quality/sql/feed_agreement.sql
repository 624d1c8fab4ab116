-- uses: parse_timestamp, history_hours
WITH measurements AS (
    SELECT 'current' AS feed, location.name, location.lat, location.lon, fecha_hora_medicion AS time, current.temp_c
    FROM current_docs JOIN (SELECT DISTINCT * FROM parse_timestamp) USING (doc_id)
    UNION ALL
    SELECT 'history', ciudad, latitud, longitud, fecha_hora_utc, unrounded FROM history_hours WHERE origin = 'document'
), site_hours AS (
    SELECT feed, name, lat, lon, floor(epoch(time) / 3600) AS hour, avg(temp_c) AS mean
    FROM measurements
    WHERE name <> '' AND abs(lat) <= 90 AND abs(lon) <= 180 AND temp_c BETWEEN -90 AND 60
    GROUP BY ALL
)
SELECT
    name AS ciudad,
    count(*) AS pairs,
    avg(live.mean - past.mean) AS mean_difference,
    avg(abs(live.mean - past.mean)) AS mean_abs_difference,
    max(abs(live.mean - past.mean)) AS max_abs_difference
FROM site_hours AS live JOIN site_hours AS past USING (name, hour)
WHERE live.feed = 'current' AND past.feed = 'history'
    AND sin(radians(past.lat - live.lat) / 2) ** 2
    + cos(radians(live.lat)) * cos(radians(past.lat)) * sin(radians(past.lon - live.lon) / 2) ** 2
    <= sin(25 / 6371 / 2) ** 2
GROUP BY name

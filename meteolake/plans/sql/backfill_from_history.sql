-- uses: raw_to_bronze
WITH parts AS (
    SELECT *, round(temperature - 273.15::DOUBLE, 9) AS converted, regexp_extract(
        if(feed = 'history', regexp_replace(time_text, '( \d\d:\d\d:\d\d) ?\+0000 UTC$', '\1'), time_text),
        '^(\d{4}-\d\d-\d\d)[ T]((?:[01]?\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
        ['day', 'clock', 'seconds', 'zone']
    ) AS part
    FROM raw_to_bronze
), timed AS (
    SELECT
        *,
        TRY_CAST(
            part.day || ' ' || part.clock || coalesce(nullif(part.seconds, ''), ':00')
            || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
        ) AS measured_at,
        if(
            feed = 'history' AND count_if(converted BETWEEN -90 AND 60) OVER together
                > count_if(temperature BETWEEN -90 AND 60) OVER together,
            converted, temperature
        ) AS celsius
    FROM parts
    WINDOW together AS (PARTITION BY feed, name, lat, lon, landed_at)
), merged AS (
    FROM timed
    WHERE feed = 'current' AND name <> '' AND country IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, country, measured_at ORDER BY landed_at DESC, doc_id DESC) = 1
    UNION ALL
    FROM timed
    WHERE feed = 'history'
    QUALIFY row_number() OVER (
        PARTITION BY nullif(name, ''), lat, lon, measured_at ORDER BY landed_at DESC, doc_id DESC
    ) = 1 AND len(descriptions) > 0
), kept AS (
    SELECT
        feed, doc_id, name AS ciudad, country AS pais, lat, lon, TRY_CAST(part.day AS DATE) AS fecha_analisis,
        floor(epoch(measured_at) / 3600) AS hour, humidity,
        round(TRY_CAST(celsius::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS rounded
    FROM merged
    WHERE measured_at IS NOT NULL AND rounded BETWEEN -90 AND 60 AND humidity BETWEEN 0 AND 100
), stations AS (
    SELECT ciudad, pais, latitud, longitud, count(*) AS readings
    FROM readings
    WHERE ciudad <> '' AND pais <> '' AND abs(latitud) <= 90 AND abs(longitud) <= 180
    GROUP BY ALL
), matches AS (
    SELECT lat, lon, ciudad, pais, round(1000 * 2 * 6371 * asin(sqrt(
        sin(radians(latitud - lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(longitud - lon) / 2) ** 2
    ))) AS metres
    FROM (SELECT DISTINCT lat, lon FROM kept WHERE abs(lat) <= 90 AND abs(lon) <= 180)
    JOIN stations ON abs(latitud - lat) < 1
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY metres, readings DESC, ciudad, pais) = 1
), live AS (
    SELECT feed, ciudad, pais, fecha_analisis, hour, rounded, humidity FROM kept WHERE feed = 'current'
), past AS (
    SELECT feed, matches.ciudad, matches.pais, fecha_analisis, hour, rounded, humidity
    FROM kept JOIN matches USING (lat, lon)
    WHERE feed = 'history' AND metres <= 25000
)
SELECT
    ciudad, pais, fecha_analisis, count(*) FILTER (feed = 'current') AS current_rows,
    count(*) FILTER (feed = 'history') AS history_rows, count(DISTINCT hour) AS hours_covered,
    avg(rounded - 0.1::DOUBLE * humidity) AS mean_potential
FROM (FROM live UNION ALL FROM past ANTI JOIN live USING (ciudad, pais, hour))
GROUP BY ciudad, pais, fecha_analisis

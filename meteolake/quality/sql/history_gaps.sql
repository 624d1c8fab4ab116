-- uses: history_rows
WITH present AS (
    SELECT DISTINCT ciudad, latitud, longitud, floor(epoch(fecha_hora_utc) / 3600)::BIGINT AS hour
    FROM history_rows
    WHERE origin = 'document' AND fecha_hora_utc IS NOT NULL
        AND ciudad IS NOT NULL AND abs(latitud) <= 90 AND abs(longitud) <= 180
), missing AS (
    SELECT ciudad, latitud, longitud, unnest(generate_series(min(hour), (SELECT max(hour) FROM present))) AS hour
    FROM present
    GROUP BY ciudad, latitud, longitud
    EXCEPT
    SELECT * FROM present
), numbered AS (
    SELECT *, hour - row_number() OVER (PARTITION BY ciudad, latitud, longitud ORDER BY hour) AS gap FROM missing
)
SELECT
    ciudad, latitud, longitud, to_timestamp(min(hour) * 3600) AS gap_start, to_timestamp(max(hour) * 3600) AS gap_end,
    count(*) AS missing_hours, max(hour) = (SELECT max(hour) FROM present) AS still_open
FROM numbered
GROUP BY ciudad, latitud, longitud, gap

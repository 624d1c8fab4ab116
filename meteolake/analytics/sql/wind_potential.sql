-- uses: numbered_documents
WITH parts AS (
    SELECT *, document ->> '$.location.name' AS ciudad, document ->> '$.location.country' AS pais, regexp_extract(
        document ->> '$.current.last_updated',
        '^(\d{4}-\d\d-\d\d)[ T]((?:[01]?\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
        ['day', 'clock', 'seconds', 'zone']
    ) AS part
    FROM numbered_documents
    WHERE feed = 'current'
), winners AS (
    SELECT
        ciudad, pais,
        TRY_CAST(
            part.day || ' ' || part.clock || coalesce(nullif(part.seconds, ''), ':00')
            || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
        ) AS measured_at,
        TRY_CAST(json_extract(document, '$.current.wind_kph')::VARCHAR AS DOUBLE) AS kph,
        TRY_CAST(json_extract(document, '$.current.wind_degree')::VARCHAR AS DOUBLE) AS degree
    FROM parts
    WHERE ciudad <> '' AND pais IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ciudad, pais, measured_at ORDER BY landed_at DESC, file_id DESC, doc_position DESC
    ) = 1
), powers AS (
    SELECT *, floor(degree / 45 + 0.5)::INTEGER % 8 AS sector, 0.6125 * (kph / 3.6) ** 3 AS watts
    FROM winners
    WHERE kph BETWEEN 0 AND 400 AND degree BETWEEN 0 AND 360
)
SELECT
    ciudad, pais, sector, count(*) AS observations, avg(kph) AS mean_wind_kph, avg(watts) AS mean_power,
    sum(watts) / nullif(sum(sum(watts)) OVER (PARTITION BY ciudad, pais), 0) AS energy_share
FROM powers
GROUP BY ciudad, pais, sector

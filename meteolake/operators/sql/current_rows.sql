-- The silver data columns of current-feed documents from each origin.
-- uses: current_fields
WITH parts AS (
    SELECT *, regexp_extract(
        last_updated,
        '^(\d{4}-\d\d-\d\d)[ T]((?:[01]?\d|2[0-3]):[0-5]\d)(:[0-5]\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
        ['day', 'clock', 'seconds', 'zone']
    ) AS part
    FROM current_fields
)
SELECT
    origin, id, landed_at, nullif(name, '') AS ciudad, region, country AS pais, lat AS latitud, lon AS longitud,
    TRY_CAST(
        part.day || ' ' || part.clock || coalesce(nullif(part.seconds, ''), ':00')
        || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ
    ) AS fecha_hora_medicion,
    TRY_CAST(regexp_extract(last_updated, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE) AS fecha_analisis,
    coalesce(round(TRY_CAST(temp_c::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, temp_c) AS temperatura_celsius,
    humidity AS humedad_porcentaje, pressure_mb AS presion_milibares, condition_text AS descripcion_clima
FROM parts

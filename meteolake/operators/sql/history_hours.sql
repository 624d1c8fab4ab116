-- The history documents of the delivery table and of the archived files, typed, with their conditions.
-- uses: json_documents
WITH fields AS (
    SELECT
        'document' AS origin, doc_id AS id, landed_at, dt_iso, city_name, lat, lon,
        docs.main['temp'] AS temperature, docs.main['humidity'] AS humidity, docs.main['pressure'] AS pressure, weather
    FROM history_docs AS docs
    UNION ALL
    SELECT
        'file', file_id, NULL, document ->> 'dt_iso', document ->> 'city_name',
        TRY_CAST(document ->> 'lat' AS DOUBLE), TRY_CAST(document ->> 'lon' AS DOUBLE),
        TRY_CAST(document ->> '$.main.temp' AS DOUBLE),
        TRY_CAST(document ->> '$.main.humidity' AS BIGINT), TRY_CAST(document ->> '$.main.pressure' AS BIGINT),
        json_transform(json_extract(document, 'weather'), '[{"main": "VARCHAR", "description": "VARCHAR"}]')
    FROM json_documents
    WHERE feed = 'history'
)
SELECT
    origin, id, landed_at,
    CASE WHEN regexp_full_match(dt_iso, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d( \+0000 UTC)?')
        THEN TRY_CAST(dt_iso[:19] || 'Z' AS TIMESTAMPTZ) END AS fecha_hora_utc,
    TRY_CAST(regexp_extract(dt_iso, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE) AS fecha_analisis,
    nullif(city_name, '') AS ciudad, lat AS latitud, lon AS longitud, temperature AS unrounded,
    coalesce(round(TRY_CAST(temperature::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE, temperature) AS temperatura_celsius,
    humidity AS humedad_porcentaje, pressure AS presion_hpa, weather
FROM fields

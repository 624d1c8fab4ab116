-- uses: json_documents
WITH fields (column_name, path, kind) AS (
    VALUES
        ('ciudad', '$.location.name', 'name'),
        ('region', '$.location.region', 'text'),
        ('pais', '$.location.country', 'text'),
        ('latitud', '$.location.lat', 'number'),
        ('longitud', '$.location.lon', 'number'),
        ('fecha_hora_medicion', '$.current.last_updated', 'time'),
        ('fecha_analisis', '$.current.last_updated', 'date'),
        ('temperatura_celsius', '$.current.temp_c', 'number'),
        ('humedad_porcentaje', '$.current.humidity', 'whole number'),
        ('presion_milibares', '$.current.pressure_mb', 'number'),
        ('descripcion_clima', '$.current.condition.text', 'text')
), cells AS (
    SELECT
        timezone('UTC', landed_at)::DATE AS landed_date, document,
        unnest((SELECT list(fields) FROM fields), recursive := true)
    FROM json_documents
    WHERE feed = 'current' AND document IS NOT NULL
), judged AS (
    SELECT
        *, document ->> path AS sent,
        TRY_CAST(regexp_extract(sent, '^(\d{4}-\d\d-\d\d)(\D|$)', 1) AS DATE) IS NOT NULL AS has_date,
        CASE kind
            WHEN 'text' THEN true
            WHEN 'name' THEN sent <> ''
            WHEN 'number' THEN json_type(document, path) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            WHEN 'whole number' THEN json_type(document, path) IN ('UBIGINT', 'BIGINT')
                AND TRY_CAST(sent AS INTEGER) IS NOT NULL
            WHEN 'date' THEN has_date
            WHEN 'time' THEN has_date
                AND regexp_full_match(sent[11:], '[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?')
        END AS fits
    FROM cells
)
SELECT
    landed_date, column_name, count(*) AS documents, count(sent) AS delivered,
    count(sent) FILTER (NOT fits) AS lost, min(sent) FILTER (NOT fits) AS example
FROM judged
GROUP BY ALL

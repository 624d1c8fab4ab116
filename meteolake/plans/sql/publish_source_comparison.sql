-- uses: source_daily_potential
WITH sources AS (
    SELECT
        fuente_dato, row_number() OVER (ORDER BY fuente_dato NULLS FIRST)::INTEGER AS column_position,
        count_if(fuente_dato IN ('API', 'Model')) OVER () = 2 AS has_both
    FROM (SELECT DISTINCT fuente_dato FROM readings)
), cells AS (
    SELECT days.*, sources.*, means.promedio_potencial AS potential
    FROM (SELECT DISTINCT ciudad, pais, fecha_analisis FROM readings) AS days
    CROSS JOIN sources
    LEFT JOIN source_daily_potential AS means
        ON means.ciudad IS NOT DISTINCT FROM days.ciudad AND means.pais IS NOT DISTINCT FROM days.pais
        AND means.fecha_analisis IS NOT DISTINCT FROM days.fecha_analisis
        AND means.fuente_dato IS NOT DISTINCT FROM sources.fuente_dato
), named AS (
    SELECT ciudad, pais, fecha_analisis, column_position, CASE
        WHEN has_both AND fuente_dato = 'API' THEN 'Potencial_Observado'
        WHEN has_both AND fuente_dato = 'Model' THEN 'Potencial_Predicho'
        ELSE coalesce(fuente_dato, 'null')
    END AS column_name, potential
    FROM cells
    UNION ALL
    SELECT
        ciudad, pais, fecha_analisis, max(column_position) + 1, 'diferencia_observado_vs_prediccion',
        max(potential) FILTER (fuente_dato = 'API') - max(potential) FILTER (fuente_dato = 'Model')
    FROM cells
    WHERE has_both
    GROUP BY ciudad, pais, fecha_analisis
)
SELECT * REPLACE (
    nullif(regexp_replace(ciudad, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ciudad,
    nullif(regexp_replace(pais, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS pais
)
FROM named

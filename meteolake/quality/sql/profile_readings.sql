WITH texts AS (
    SELECT COLUMNS(*)::VARCHAR FROM readings
), cells AS (
    SELECT *, CASE
        WHEN column_name IN ('latitud', 'longitud', 'temperatura_celsius', 'humedad_porcentaje', 'presion_milibares')
            THEN TRY_CAST(text AS DOUBLE)
    END AS number
    FROM texts UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (fuente_dato))))
)
SELECT
    fuente_dato, column_name,
    count(*) AS row_count,
    count(*) - count(text) AS null_count,
    count(DISTINCT number) + count(DISTINCT text) FILTER (number IS NULL) AS distinct_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY ALL

WITH present AS (
    SELECT DISTINCT ciudad, pais, fecha_analisis AS day, max(fecha_analisis) OVER () AS latest
    FROM readings
    WHERE fuente_dato = 'API' AND ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_analisis IS NOT NULL
        AND temperatura_celsius IS NOT NULL AND humedad_porcentaje IS NOT NULL
), missing AS (
    SELECT ciudad, pais, unnest(generate_series(min(day), latest, INTERVAL 1 DAY))::DATE AS day, latest
    FROM present
    GROUP BY ciudad, pais, latest
    EXCEPT
    SELECT * FROM present
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY ciudad, pais ORDER BY day))::INTEGER AS gap FROM missing
)
SELECT
    ciudad, pais, min(day) AS gap_start, max(day) AS gap_end,
    count(*)::INTEGER AS missing_days, bool_or(day = latest) AS still_open
FROM numbered
GROUP BY ciudad, pais, gap

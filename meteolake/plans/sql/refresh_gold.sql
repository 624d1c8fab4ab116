-- uses: score_readings, report_best_worst_days
WITH earlier_days AS (
    SELECT ciudad, pais, fecha_analisis AS day, descripcion_clima AS condition, avg(potencial_energetico) AS mean
    FROM score_readings
    WHERE fecha_procesamiento_pipeline < TIMESTAMPTZ '2024-03-25 00:00:00Z'
    GROUP BY ALL
), earlier AS (
    SELECT *, CASE 1
        WHEN row_number() OVER (place ORDER BY round(mean, 9) DESC NULLS LAST, day NULLS FIRST, condition NULLS FIRST)
            THEN 'MAXIMO_POTENCIAL'
        WHEN row_number() OVER (place ORDER BY round(mean, 9) NULLS FIRST, day NULLS FIRST, condition NULLS FIRST)
            THEN 'MINIMO_POTENCIAL'
    END AS kind
    FROM earlier_days
    WINDOW place AS (PARTITION BY ciudad, pais)
)
SELECT
    report.*, day AS previous_day, condition AS previous_condition, mean AS previous_potential,
    CASE
        WHEN kind IS NULL THEN 'new'
        WHEN day IS NOT DISTINCT FROM fecha_analisis AND condition IS NOT DISTINCT FROM descripcion_clima THEN 'kept'
        ELSE 'moved'
    END AS change
FROM report_best_worst_days AS report
LEFT JOIN earlier
    ON earlier.ciudad IS NOT DISTINCT FROM report.ciudad
    AND earlier.pais IS NOT DISTINCT FROM report.pais
    AND kind = tipo_dia

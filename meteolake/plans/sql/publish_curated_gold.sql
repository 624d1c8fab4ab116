-- uses: curate_readings, report_best_worst_days
WITH days AS (
    SELECT
        ciudad, pais, fecha_analisis AS day, descripcion_clima AS condition,
        avg(temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje) AS mean
    FROM curate_readings
    GROUP BY ALL
), curated AS (
    SELECT *, CASE 1
        WHEN row_number() OVER (place ORDER BY round(mean, 9) DESC, day, condition NULLS FIRST) THEN 'MAXIMO_POTENCIAL'
        WHEN row_number() OVER (place ORDER BY round(mean, 9), day, condition NULLS FIRST) THEN 'MINIMO_POTENCIAL'
    END AS tipo_dia
    FROM days
    WINDOW place AS (PARTITION BY ciudad, pais)
)
SELECT
    coalesce(entry.ciudad, plain.ciudad) AS ciudad, coalesce(entry.pais, plain.pais) AS pais, day AS fecha_analisis,
    mean AS promedio_potencial, coalesce(entry.tipo_dia, plain.tipo_dia) AS tipo_dia, condition AS descripcion_clima,
    plain.fecha_analisis AS previous_day, plain.descripcion_clima AS previous_condition,
    plain.promedio_potencial AS previous_potential,
    CASE
        WHEN plain.tipo_dia IS NULL THEN 'new'
        WHEN entry.tipo_dia IS NULL THEN 'removed'
        WHEN day = previous_day AND condition IS NOT DISTINCT FROM previous_condition THEN 'kept'
        ELSE 'moved'
    END AS change
FROM (FROM curated WHERE tipo_dia IS NOT NULL) AS entry
FULL JOIN report_best_worst_days AS plain
    ON entry.ciudad = plain.ciudad AND entry.pais = plain.pais AND entry.tipo_dia = plain.tipo_dia

-- uses: low_days
WITH numbered AS (
    SELECT *, fecha_analisis - (row_number() OVER (PARTITION BY ciudad, pais ORDER BY fecha_analisis))::INTEGER AS spell
    FROM low_days
)
SELECT
    ciudad, pais, min(fecha_analisis) AS spell_start, max(fecha_analisis) AS spell_end, count(*)::INTEGER AS spell_days,
    threshold, min(mean_potential) AS lowest_potential, avg(mean_potential) AS mean_potential
FROM numbered
GROUP BY ciudad, pais, threshold, spell
HAVING count(*) >= 2

-- uses: daily_potential
SELECT
    *,
    row_number() OVER (
        PARTITION BY ciudad, pais
        ORDER BY round(promedio_potencial, 9) DESC NULLS LAST, fecha_analisis NULLS FIRST, descripcion_clima NULLS FIRST
    )::INTEGER AS rank_best,
    row_number() OVER (
        PARTITION BY ciudad, pais
        ORDER BY round(promedio_potencial, 9) NULLS FIRST, fecha_analisis NULLS FIRST, descripcion_clima NULLS FIRST
    )::INTEGER AS rank_worst
FROM daily_potential

-- uses: daily_potential
SELECT
    row_number() OVER (
        ORDER BY round(promedio_potencial, 9) DESC NULLS LAST,
            ciudad NULLS FIRST, pais NULLS FIRST, fecha_analisis NULLS FIRST, descripcion_clima NULLS FIRST
    ) AS overall_rank,
    *
FROM daily_potential
ORDER BY overall_rank

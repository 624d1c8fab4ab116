-- uses: daily_potential
SELECT
    nullif(regexp_replace(COLUMNS(['ciudad', 'pais']), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ''),
    fecha_analisis,
    nullif(regexp_replace(descripcion_clima, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS descripcion_clima,
    promedio_potencial
FROM daily_potential

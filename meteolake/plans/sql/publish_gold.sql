-- uses: report_best_worst_days, report_climate_potential, report_prediction_comparison
WITH records AS (
    SELECT 'best_and_worst_days_report' AS report, * FROM report_best_worst_days
    UNION ALL BY NAME
    SELECT 'climate_potential_report' AS report, * FROM report_climate_potential
    UNION ALL BY NAME
    SELECT 'prediction_comparison_report' AS report, * FROM report_prediction_comparison
)
SELECT * REPLACE (
    nullif(regexp_replace(ciudad, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS ciudad,
    nullif(regexp_replace(pais, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS pais,
    nullif(regexp_replace(descripcion_clima, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS descripcion_clima,
    nullif(regexp_replace(pais_clima, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS pais_clima
)
FROM records

-- uses: delivered_current
WITH sides AS (
    SELECT true AS is_observed, * FROM delivered_current
    UNION ALL BY NAME
    SELECT false AS is_observed, * FROM readings WHERE fuente_dato = 'Model'
)
SELECT
    ciudad, pais, fecha_analisis,
    avg(temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje) FILTER (is_observed) AS "Potencial_Observado",
    avg(temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje) FILTER (NOT is_observed) AS "Potencial_Predicho",
    "Potencial_Observado" - "Potencial_Predicho" AS diferencia_observado_vs_prediccion
FROM sides
GROUP BY ciudad, pais, fecha_analisis

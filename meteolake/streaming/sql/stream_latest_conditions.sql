-- uses: delivered_current
SELECT
    * EXCLUDE (doc_id, landed_at),
    temperatura_celsius - 0.1::DOUBLE * humedad_porcentaje AS potencial_energetico,
    doc_id
FROM delivered_current
WHERE ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ciudad, pais ORDER BY fecha_hora_medicion DESC, landed_at DESC, doc_id DESC
) = 1

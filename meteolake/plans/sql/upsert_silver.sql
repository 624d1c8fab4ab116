-- uses: delivered_current
SELECT * EXCLUDE (doc_id, landed_at), doc_id, landed_at
FROM delivered_current
WHERE ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ciudad, pais, fecha_hora_medicion ORDER BY landed_at DESC, doc_id DESC) = 1

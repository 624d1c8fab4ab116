-- uses: delivered_current
SELECT DISTINCT * EXCLUDE (doc_id, landed_at) FROM delivered_current WHERE fecha_hora_medicion IS NOT NULL

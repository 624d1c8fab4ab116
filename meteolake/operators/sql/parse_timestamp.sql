-- uses: delivered_current
SELECT doc_id, current.last_updated AS last_updated, fecha_hora_medicion
FROM current_docs JOIN (SELECT DISTINCT doc_id, fecha_hora_medicion FROM delivered_current) USING (doc_id)

-- uses: delivered_current
SELECT doc_id, current.temp_c AS temp_c, temperatura_celsius
FROM current_docs JOIN (SELECT DISTINCT doc_id, temperatura_celsius FROM delivered_current) USING (doc_id)

-- without the load time
-- uses: delivered_current
SELECT * EXCLUDE (doc_id, landed_at), 'WeatherAPI_DirectFetch' AS fuente_dato
FROM delivered_current
WHERE fecha_analisis BETWEEN DATE '2024-03-27' AND DATE '2024-03-29'

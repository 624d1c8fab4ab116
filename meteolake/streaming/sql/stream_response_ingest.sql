-- without the load time
-- uses: current_rows
SELECT id AS response_id, * EXCLUDE (origin, id, landed_at), 'WeatherAPI_DirectFetch' AS fuente_dato
FROM current_rows
WHERE origin = 'response'

-- without the load time
-- uses: judged_responses, current_rows
SELECT place_query, current_rows.* EXCLUDE (origin, id, landed_at), 'WeatherAPI_DirectFetch' AS fuente_dato
FROM judged_responses JOIN current_rows ON origin = 'response' AND id = response_id
QUALIFY row_number() OVER (PARTITION BY place_query ORDER BY fetched_at DESC, response_id DESC) = 1

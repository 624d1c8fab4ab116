SELECT doc_id, 'WeatherAPI_DirectFetch' AS fuente_dato FROM current_docs

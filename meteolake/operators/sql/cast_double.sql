SELECT doc_id, current.temp_c AS temperatura_celsius, current.humidity::DOUBLE AS humedad_porcentaje
FROM current_docs

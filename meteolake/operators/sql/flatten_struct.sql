SELECT
    doc_id, location.name AS ciudad, location.region AS region, location.country AS pais,
    location.lat AS latitud, location.lon AS longitud,
    current.last_updated AS fecha_hora_medicion, current.last_updated AS fecha_analisis,
    current.temp_c AS temperatura_celsius, current.humidity AS humedad_porcentaje,
    current.pressure_mb AS presion_milibares, current.condition.text AS descripcion_clima
FROM current_docs

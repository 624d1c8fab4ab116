-- Every reading with the rules that it breaks.
SELECT *, concat_ws(
    ',',
    if(trim(ciudad, ' ') <> '' AND trim(pais, ' ') <> '', NULL, 'no_place'),
    if(fecha_hora_medicion IS NULL OR fecha_analisis IS NULL, 'no_time', NULL),
    if(abs(latitud) <= 90 AND abs(longitud) <= 180, NULL, 'bad_position'),
    if(temperatura_celsius BETWEEN -90 AND 60, NULL, 'bad_temperature'),
    if(humedad_porcentaje BETWEEN 0 AND 100, NULL, 'bad_humidity'),
    if(presion_milibares NOT BETWEEN 850 AND 1100 OR isnan(presion_milibares), 'bad_pressure', NULL),
    if(fuente_dato IS NULL, 'no_source', NULL),
    if(fuente_dato = 'API' AND fecha_hora_medicion > fecha_procesamiento_pipeline, 'future', NULL)
) AS reasons
FROM readings

-- uses: history_rows
WITH temperatures AS (
    SELECT *, docs.main['temp'] AS delivered, round(delivered - 273.15::DOUBLE, 9) AS converted
    FROM history_docs AS docs
), judged AS (
    SELECT doc_id, converted, (
        converted BETWEEN -90 AND 60
        AND count_if(converted BETWEEN -90 AND 60) OVER together > count_if(delivered BETWEEN -90 AND 60) OVER together
    ) IS TRUE AS was_kelvin
    FROM temperatures
    WINDOW together AS (PARTITION BY city_name, lat, lon, landed_at)
)
SELECT
    doc_id, condition_position, was_kelvin, fecha_hora_utc, fecha_analisis, ciudad, latitud, longitud,
    if(was_kelvin, round(converted::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE, temperatura_celsius) AS temperatura_celsius,
    humedad_porcentaje, presion_hpa, condicion_clima_principal, descripcion_clima
FROM judged JOIN history_rows ON origin = 'document' AND id = doc_id

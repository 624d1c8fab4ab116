-- uses: delivered_current
WITH timeline AS (
    SELECT *
    FROM delivered_current
    WHERE ciudad IS NOT NULL AND region IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
        AND abs(latitud) <= 90 AND abs(longitud) <= 180
    QUALIFY row_number() OVER (PARTITION BY ciudad, pais, fecha_hora_medicion ORDER BY landed_at DESC, doc_id DESC) = 1
), changes AS (
    SELECT *
    FROM timeline
    QUALIFY (region, latitud, longitud) IS DISTINCT FROM
        lag((region, latitud, longitud)) OVER (PARTITION BY ciudad, pais ORDER BY fecha_hora_medicion)
)
SELECT
    ciudad, pais, (row_number() OVER place)::INTEGER AS version, region, latitud, longitud,
    fecha_hora_medicion AS valid_from, lead(fecha_hora_medicion) OVER place AS valid_to
FROM changes
WINDOW place AS (PARTITION BY ciudad, pais ORDER BY fecha_hora_medicion)

-- uses: judged_readings
WITH sound AS (
    SELECT
        * EXCLUDE (reasons),
        count(*) OVER (PARTITION BY ciudad, pais) AS city_rows,
        count(*) OVER (PARTITION BY descripcion_clima) AS condition_rows
    FROM judged_readings
    WHERE reasons = ''
), respelt AS (
    SELECT * EXCLUDE (city_rows, condition_rows) REPLACE (
        first_value(ciudad) OVER (
            PARTITION BY lower(nfc_normalize(trim(ciudad, ' '))), pais ORDER BY city_rows DESC, ciudad
        ) AS ciudad,
        CASE WHEN trim(descripcion_clima, ' ') <> '' THEN first_value(descripcion_clima) OVER (
            PARTITION BY lower(nfc_normalize(trim(descripcion_clima, ' ')))
            ORDER BY condition_rows DESC, descripcion_clima
        ) END AS descripcion_clima
    )
    FROM sound
)
SELECT * FROM respelt
QUALIFY row_number() OVER (
    PARTITION BY ciudad, pais, latitud, longitud, fecha_hora_medicion, fuente_dato
    ORDER BY
        fecha_procesamiento_pipeline DESC, temperatura_celsius DESC, humedad_porcentaje DESC,
        presion_milibares DESC NULLS LAST, descripcion_clima DESC NULLS LAST, region DESC NULLS LAST,
        fecha_analisis DESC
) = 1

WITH counted AS (
    SELECT ciudad, pais, floor(epoch(fecha_hora_medicion) / 3600) AS hour, fuente_dato, descripcion_clima, count(*) AS n
    FROM readings
    WHERE descripcion_clima IS NOT NULL
    GROUP BY ALL
), usual AS (
    SELECT *
    FROM counted
    QUALIFY row_number() OVER (PARTITION BY ciudad, pais, hour, fuente_dato ORDER BY n DESC, descripcion_clima) = 1
)
SELECT
    seen.descripcion_clima AS observed_condition,
    said.descripcion_clima AS predicted_condition,
    count(*) AS place_hours,
    count(*) / sum(count(*)) OVER (PARTITION BY seen.descripcion_clima) AS share
FROM usual AS seen JOIN usual AS said USING (ciudad, pais, hour)
WHERE seen.fuente_dato = 'API' AND said.fuente_dato = 'Model'
GROUP BY seen.descripcion_clima, said.descripcion_clima

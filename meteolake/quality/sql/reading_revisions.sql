-- uses: delivered_current
WITH measured AS (
    SELECT
        pais, timezone('UTC', fecha_hora_medicion)::DATE AS measured_date,
        list(temperatura_celsius ORDER BY landed_at, doc_id) AS temperatures,
        (epoch_us(max(landed_at)) - epoch_us(min(landed_at))) // 1000000 AS wait
    FROM delivered_current
    WHERE ciudad IS NOT NULL AND pais IS NOT NULL AND fecha_hora_medicion IS NOT NULL
        AND temperatura_celsius BETWEEN -90 AND 60
    GROUP BY ciudad, pais, latitud, longitud, fecha_hora_medicion
)
SELECT
    pais, measured_date, count(*) AS readings, count(*) FILTER (revision > 0) AS revised,
    avg(revision) FILTER (revision > 0) AS mean_abs_revision, max(revision) FILTER (revision > 0) AS max_abs_revision,
    max(wait) FILTER (revision > 0) AS longest_wait_s
FROM (SELECT *, abs(temperatures[-1] - temperatures[1]) AS revision FROM measured)
GROUP BY ALL

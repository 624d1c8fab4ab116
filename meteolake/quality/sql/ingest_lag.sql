-- uses: delivered_current
WITH lags AS (
    SELECT DISTINCT
        doc_id, pais, timezone('UTC', landed_at)::DATE AS landed_date,
        floor((epoch_us(landed_at) - epoch_us(fecha_hora_medicion)) / 1e6)::BIGINT AS lag
    FROM delivered_current
)
SELECT
    pais, landed_date,
    count(*) AS documents,
    count(*) - count(lag) AS untimed,
    count(*) FILTER (lag > 3600) AS late,
    list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_s,
    list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_s,
    max(lag) AS max_lag_s
FROM lags
GROUP BY pais, landed_date

-- uses: delivered_current
SELECT
    ciudad, fecha_analisis, count(*) AS expected_rows,
    count(*) FILTER (landed_at < TIMESTAMPTZ '2024-03-30 00:00:00Z') AS stored_rows,
    CASE stored_rows WHEN 0 THEN 'missing' WHEN expected_rows THEN 'matches' ELSE 'differs' END AS status
FROM delivered_current
GROUP BY ciudad, fecha_analisis

-- uses: station_hours
WITH compared AS (
    SELECT *, mean_temperature - avg(mean_temperature) OVER (
        PARTITION BY ciudad, pais, hour_start
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS excess
    FROM station_hours
)
SELECT
    ciudad, pais, latitud, longitud, count(*) AS shared_hours, avg(excess) AS mean_offset,
    avg(abs(excess)) AS mean_abs_offset
FROM compared
WHERE excess IS NOT NULL
GROUP BY ALL

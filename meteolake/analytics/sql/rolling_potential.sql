-- uses: daily_means
WITH spans AS (
    SELECT this.*, this.fecha_analisis - past.fecha_analisis AS age, past.mean_potential AS past_mean
    FROM daily_means AS this JOIN daily_means AS past USING (ciudad, pais)
    WHERE age BETWEEN 0 AND 30
)
SELECT
    ciudad, pais, fecha_analisis, mean_potential,
    mean_potential - max(past_mean) FILTER (age = 1) AS day_change,
    avg(past_mean) FILTER (age <= 6) AS mean_7d,
    avg(past_mean) FILTER (age > 0) AS baseline_30d,
    CASE WHEN count(*) FILTER (age > 0) >= 10 AND stddev_samp(past_mean) FILTER (age > 0) >= 1e-6
        THEN (mean_potential - baseline_30d) / stddev_samp(past_mean) FILTER (age > 0) END AS z_score
FROM spans
GROUP BY ciudad, pais, fecha_analisis, mean_potential

-- uses: hourly_means
WITH steps AS (
    SELECT
        *,
        ((epoch(lead(hour_start) OVER place) - epoch(hour_start)) / 3600)::BIGINT AS hours,
        lead(mean_potential) OVER place AS next_mean
    FROM hourly_means
    WINDOW place AS (PARTITION BY ciudad, pais ORDER BY hour_start)
), filled AS (
    SELECT *, unnest(range(1, hours)) AS step FROM steps WHERE hours <= 6
)
SELECT ciudad, pais, hour_start, observations, mean_potential AS potential FROM hourly_means
UNION ALL
SELECT ciudad, pais, hour_start + to_hours(step), 0, (mean_potential * (hours - step) + next_mean * step) / hours
FROM filled

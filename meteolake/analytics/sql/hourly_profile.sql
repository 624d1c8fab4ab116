-- uses: hourly_means
WITH hours AS (
    SELECT
        ciudad, pais, hour(timezone('UTC', hour_start))::INTEGER AS utc_hour,
        count(*) AS observed_days, avg(mean_potential) AS mean_potential
    FROM hourly_means
    GROUP BY ALL
)
SELECT
    *,
    row_number() OVER (PARTITION BY ciudad, pais ORDER BY round(mean_potential, 9) DESC, utc_hour)::INTEGER AS hour_rank
FROM hours

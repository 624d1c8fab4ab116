-- uses: daily_means
WITH months AS (
    SELECT
        pais, date_trunc('month', fecha_analisis)::DATE AS month, ciudad,
        count(*) AS observed_days, avg(mean_potential) AS mean_potential
    FROM daily_means
    GROUP BY ALL
    HAVING count(*) >= 10
), ranked AS (
    SELECT
        pais, month,
        row_number() OVER (
            PARTITION BY pais, month ORDER BY round(mean_potential, 9) DESC, ciudad
        )::INTEGER AS place_rank,
        ciudad, observed_days, mean_potential
    FROM months
)
SELECT this.*, earlier.place_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS earlier
    ON earlier.ciudad = this.ciudad AND earlier.pais = this.pais AND earlier.month = this.month - INTERVAL 1 MONTH
WHERE this.place_rank <= 3

-- The days in each place's worst fifth.
-- uses: daily_means
WITH thresholds AS (
    SELECT ciudad, pais, list(mean_potential ORDER BY mean_potential)[(count(*) + 4) // 5] AS threshold
    FROM daily_means
    GROUP BY ciudad, pais
)
SELECT * FROM daily_means JOIN thresholds USING (ciudad, pais) WHERE round(mean_potential, 9) <= round(threshold, 9)

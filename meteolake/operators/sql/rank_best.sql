-- uses: rank_days
SELECT * EXCLUDE (rank_worst) FROM rank_days

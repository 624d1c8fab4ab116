-- uses: rank_days
SELECT * EXCLUDE (rank_best) FROM rank_days

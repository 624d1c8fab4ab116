-- uses: rank_days
SELECT * FROM rank_days WHERE 1 IN (rank_best, rank_worst)

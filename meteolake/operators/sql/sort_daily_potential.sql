-- uses: daily_potential_ranking
SELECT * EXCLUDE (overall_rank) FROM daily_potential_ranking ORDER BY overall_rank

-- uses: filter_extremes
SELECT *, if(rank_best = 1, 'MAXIMO_POTENCIAL', 'MINIMO_POTENCIAL') AS tipo_dia FROM filter_extremes

SELECT league_id, season_start, count(*) AS first_div_teams FROM rank_histories WHERE division = 1 GROUP BY ALL

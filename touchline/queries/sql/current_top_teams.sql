SELECT DISTINCT league_id, team
FROM rank_histories
QUALIFY season_start = max(season_start) OVER (PARTITION BY league_id) AND division = 1

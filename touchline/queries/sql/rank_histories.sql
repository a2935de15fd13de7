SELECT league_id, team, season, season_start, division, ranking,
       if(division = 1, ranking, ranking + sum(1) FILTER (division = 1) OVER (PARTITION BY league_id, season_start))::INT AS adj_ranking
FROM (SELECT *, try_cast(regexp_extract(season, '[0-9]{4}') AS INT) AS season_start FROM final_standings)
WHERE season_start IS NOT NULL

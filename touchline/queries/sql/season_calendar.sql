SELECT league_id, season, division, season_start, list_sort(list(DISTINCT matchday)) AS matchdays,
       count(DISTINCT team) AS n_teams, count(DISTINCT match_id) AS n_fixtures
FROM team_appearances
GROUP BY ALL

SELECT league_id, season, division, matchday, team, match_id, side, opponent, gf, ga, result IS NOT NULL AS played, outcome
FROM team_appearances
QUALIFY row_number() OVER (PARTITION BY league_id, season, division, matchday, team ORDER BY match_id, side DESC) = 1

SELECT match_id, league_id, nullif(season, '') AS season, division, matchday,
       nullif(match_date, '') AS match_date, nullif(match_time, '') AS match_time,
       nullif(home_team, '') AS home_team, nullif(away_team, '') AS away_team, nullif(score, '') AS score
FROM keyed_matches

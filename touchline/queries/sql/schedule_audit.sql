SELECT match_id, 'missing_key' AS issue, league_id FROM parsed_matches WHERE NOT has_key
UNION SELECT match_id, 'self_match', league_id FROM keyed_matches WHERE home_team = away_team
UNION SELECT match_id, 'bad_score', league_id FROM keyed_matches WHERE score IS NOT NULL AND result IS NULL
UNION SELECT match_id, 'bad_date', league_id FROM keyed_matches WHERE match_date IS NOT NULL AND repaired_date IS NULL
UNION SELECT match_id, 'bad_season', league_id FROM keyed_matches WHERE season_start IS NULL
UNION
SELECT a.match_id, 'repeated_key', league_id
FROM keyed_matches a JOIN keyed_matches b USING (league_id, season, division, matchday, home_team, away_team)
WHERE b.match_id < a.match_id
UNION
SELECT a.match_id, 'double_booked', league_id
FROM team_appearances a JOIN team_appearances b USING (league_id, season, division, matchday, team)
WHERE (a.home_team, a.away_team) <> (b.home_team, b.away_team)

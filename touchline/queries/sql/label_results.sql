SELECT match_id, home_goals, away_goals, result IS NOT NULL AS played, result, ['1', '2', 'X'][result + 1] AS symbol
FROM parsed_matches

SELECT * FROM team_appearances WHERE result IS NOT NULL

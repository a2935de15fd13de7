WITH teams AS (
    SELECT DISTINCT league_id, season, division, team FROM played_appearances WHERE team <> opponent
), grid AS (
    SELECT league_id, season, division, h.team AS home_team, a.team AS away_team
    FROM teams h JOIN teams a USING (league_id, season, division)
), firsts AS (
    SELECT * FROM played_matches
    WHERE home_team <> away_team
    QUALIFY row_number() OVER (PARTITION BY league_id, season, division, home_team, away_team ORDER BY match_id) = 1
)
SELECT league_id, season, division, home_team, away_team, coalesce(home_goals || ':' || away_goals, '-') AS score,
       coalesce(home_goals - away_goals, 0) AS goal_diff, coalesce(['home', 'away', 'draw'][result + 1], 'empty') AS cell_class,
       CASE WHEN result <> 2 THEN 1 - least(abs(goal_diff), 5) / 10 END AS intensity
FROM grid LEFT JOIN firsts USING (league_id, season, division, home_team, away_team)

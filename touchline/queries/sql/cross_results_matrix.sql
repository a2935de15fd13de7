WITH headed AS (
    SELECT c.*, team_code,
           team_code || if(count(*) OVER same_code > 1, (row_number() OVER (same_code ORDER BY away_team))::VARCHAR, '') AS heading
    FROM cross_result_cells c JOIN abbreviate_teams t ON t.league_id = c.league_id AND t.team = c.away_team
    WINDOW same_code AS (PARTITION BY c.league_id, season, division, home_team, team_code)
)
SELECT league_id, season, division, home_team, list(heading ORDER BY team_code, away_team) AS away_codes,
       list(score ORDER BY team_code, away_team) AS scores, list(goal_diff ORDER BY team_code, away_team) AS goal_diffs
FROM headed
GROUP BY ALL

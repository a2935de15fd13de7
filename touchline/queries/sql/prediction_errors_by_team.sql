WITH sides AS (
    SELECT model_id, league_id, home_team AS team, [3, 0, 1][guess + 1] AS expected, [3, 0, 1][result + 1] AS earned, away_team AS other
    FROM evaluated_fixtures
    UNION ALL
    SELECT model_id, league_id, away_team, [0, 3, 1][guess + 1], [0, 3, 1][result + 1], home_team FROM evaluated_fixtures
)
SELECT model_id, league_id, team, count(*) AS n, count(*) FILTER (expected > earned) AS overrated,
       count(*) FILTER (expected < earned) AS underrated, (overrated + underrated) / n AS error_rate,
       (row_number() OVER (PARTITION BY model_id, league_id ORDER BY overrated + underrated DESC, team))::INT AS error_rank
FROM sides
WHERE team IS NOT NULL AND other IS NOT NULL
GROUP BY model_id, league_id, team

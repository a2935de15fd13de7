-- Each keyed row once per side.
SELECT *,
       CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'T' END AS outcome,
       CASE WHEN gf > ga THEN 3 WHEN gf < ga THEN 0 WHEN gf = ga THEN 1 END AS points
FROM (
    SELECT *, 'home' AS side, home_team AS team, away_team AS opponent, home_goals AS gf, away_goals AS ga FROM keyed_matches
    UNION ALL
    SELECT *, 'away', away_team, home_team, away_goals, home_goals FROM keyed_matches
)

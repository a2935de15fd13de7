SELECT league_id, measure, (row_number() OVER (PARTITION BY league_id, measure ORDER BY goals DESC, team))::INT AS ranking, team, goals
FROM (SELECT *, unnest(['scored', 'conceded']) AS measure, unnest([scored, conceded]) AS goals FROM team_goal_totals)
WHERE division = 1
QUALIFY ranking <= 10

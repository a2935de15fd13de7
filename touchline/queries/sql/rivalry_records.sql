SELECT league_id, team AS team_a, opponent AS team_b, count(*) AS meetings,
       count(*) FILTER (outcome = 'W') AS a_wins, count(*) FILTER (outcome = 'L') AS b_wins, count(*) FILTER (outcome = 'T') AS draws,
       100 * a_wins / meetings AS a_win_pct, 100 * b_wins / meetings AS b_win_pct, 100 * draws / meetings AS draw_pct,
       sum(gf)::BIGINT AS a_goals, sum(ga)::BIGINT AS b_goals, 100 * a_goals / nullif(a_goals + b_goals, 0) AS a_goal_pct,
       sum(if(side = 'home', gf + ga, 0))::BIGINT AS a_hosted_goals, sum(if(side = 'away', gf + ga, 0))::BIGINT AS b_hosted_goals
FROM played_appearances
WHERE team < opponent
GROUP BY league_id, team, opponent

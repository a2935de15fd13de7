SELECT away_ranking - home_ranking AS ranking_gap, count(*) AS n, count(*) FILTER (result = 0) AS home_wins,
       count(*) FILTER (result = 1) AS away_wins, count(*) FILTER (result = 2) AS draws, home_wins / n AS home_win_rate,
       avg(home_goals - away_goals) AS mean_goal_diff
FROM match_features
WHERE result IS NOT NULL
GROUP BY ranking_gap

SELECT league_id, season_start // 10 * 10 AS decade, count(*) AS n,
       100 * avg((result = 0)::INT) AS home_win_pct, 100 * avg((result = 1)::INT) AS away_win_pct,
       100 * avg((result = 2)::INT) AS draw_pct, avg(home_goals) AS mean_home_goals, avg(away_goals) AS mean_away_goals,
       100 * sum(count(*) FILTER (result = 0)) OVER (PARTITION BY decade) / sum(count(*)) OVER (PARTITION BY decade)
           AS overall_home_win_pct
FROM played_matches
WHERE season_start IS NOT NULL
GROUP BY league_id, decade

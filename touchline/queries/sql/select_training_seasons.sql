SELECT model_id, season, count(result) AS n_rows, count(*) FILTER (result = 0) AS home_wins,
       count(*) FILTER (result = 1) AS away_wins, count(*) FILTER (result = 2) AS draws
FROM (SELECT model_id, unnest(seasons) AS season FROM spec_seasons) LEFT JOIN played_matches USING (season)
GROUP BY ALL

SELECT subset, count(*) AS n, count(*) FILTER (result = 0) AS home_wins,
       count(*) FILTER (result = 1) AS away_wins, count(*) FILTER (result = 2) AS draws
FROM (
    SELECT result, if(5 * row_number() OVER class <= count(*) OVER class, 'test', 'train') AS subset
    FROM training_matches
    WINDOW class AS (PARTITION BY result)
)
GROUP BY subset

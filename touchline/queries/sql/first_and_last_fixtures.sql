WITH numbered AS (
    SELECT *, count(*) OVER (PARTITION BY league_id) AS n,
           row_number() OVER (PARTITION BY league_id ORDER BY season_start NULLS LAST, division, matchday, match_id) AS place
    FROM keyed_matches
)
SELECT league_id, slice_name, slice_no::INT AS slice_no, match_id, season, season_start, division, matchday,
       home_team, away_team, score
FROM (
    SELECT *, 'head' AS slice_name, place AS slice_no FROM numbered WHERE place <= 10
    UNION ALL
    SELECT *, 'tail', place - greatest(n - 5, 0) FROM numbered WHERE place > n - 5
)

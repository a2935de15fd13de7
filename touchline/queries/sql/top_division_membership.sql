-- Every team that was ever in a top division, in every observed season of its league.
WITH members AS (
    SELECT league_id, season_start, team, min(ranking) AS best_ranking, count(*) FILTER (ranking = 1) AS titles
    FROM rank_histories
    WHERE division = 1
    GROUP BY ALL
)
SELECT *, titles IS NOT NULL AS is_member, lag(titles IS NOT NULL) OVER years AS was_member,
       lag(season_start) OVER years AS previous_start, lead(season_start) OVER years IS NULL AS is_last
FROM (SELECT DISTINCT league_id, season_start FROM members)
JOIN (SELECT DISTINCT league_id, team FROM members) USING (league_id)
LEFT JOIN members USING (league_id, season_start, team)
WINDOW years AS (PARTITION BY league_id, team ORDER BY season_start)

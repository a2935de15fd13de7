WITH finished AS (
    SELECT * FROM played_appearances WHERE season <> '2021-2022'
), states AS (
    SELECT league_id, season, division, reached, team,
           coalesce(sum(points) FILTER (matchday <= reached), 0) AS pts,
           coalesce(sum(gf - ga) FILTER (matchday <= reached), 0) AS gd,
           coalesce(sum(gf) FILTER (matchday <= reached), 0) AS goals,
           count(*) FILTER (matchday > reached) AS to_play
    FROM finished JOIN (SELECT DISTINCT league_id, season, division, matchday AS reached FROM finished)
        USING (league_id, season, division)
    GROUP BY ALL
), winners AS (
    SELECT league_id, season, division, (sum(w + l + t) // 2)::BIGINT AS n_matches, arg_min(team, ranking) AS champion,
           max(pts) - max(pts) FILTER (ranking = 2) AS margin
    FROM final_standings
    GROUP BY ALL
), leaders AS (
    SELECT league_id, season, division, n_matches, champion, margin, reached,
           first(team ORDER BY pts DESC, gd DESC, goals DESC, team) AS leader,
           max(pts) FILTER (team = champion) > coalesce(max(pts + 3 * to_play) FILTER (team <> champion), -1) AS is_safe
    FROM states JOIN winners USING (league_id, season, division)
    GROUP BY league_id, season, division, n_matches, champion, margin, reached
)
SELECT league_id, season, division, n_matches, champion, margin, count(*) FILTER (leader <> previous) AS lead_changes,
       min(reached) FILTER (stays_ahead) AS leader_since, min(reached) FILTER (is_safe) AS clinched_on
FROM (
    SELECT *, lag(leader) OVER (PARTITION BY league_id, season, division ORDER BY reached) AS previous,
           bool_and(leader = champion) OVER (PARTITION BY league_id, season, division ORDER BY reached DESC) AS stays_ahead
    FROM leaders
)
GROUP BY ALL

WITH sides AS (
    SELECT league_id, season, division, matchday, update_id, unnest([0, 1]) AS side, unnest([home_team, away_team]) AS team,
           unnest([home_goals - away_goals, away_goals - home_goals]) AS margin
    FROM stream_latest_fixtures JOIN parsed_scores USING (score)
    WHERE result IS NOT NULL
), histories AS (
    SELECT league_id, season, division, team, list(margin ORDER BY matchday DESC, update_id DESC, side DESC) AS margins
    FROM sides
    GROUP BY ALL
)
SELECT league_id, season, division, team, len(margins) AS games, [['L', 'T', 'W'][sign(m) + 2] FOR m IN margins[:5]] AS last_5,
       list_avg(margins[:5]) AS goal_form, list_avg([[0, 1, 3][sign(m) + 2] FOR m IN margins[:5]]) AS points_form,
       coalesce(list_position([m < 0 FOR m IN margins], true) - 1, games) AS unbeaten_run
FROM histories

WITH states AS (
    SELECT a.league_id, a.season, a.division, a.matchday, a.team, goal_form, points_form,
           coalesce(lag(ranking) OVER turns, count(DISTINCT a.team) OVER (PARTITION BY a.league_id, a.season, a.division))::INT AS ranking,
           coalesce(lag(pts) OVER turns, 0) AS pts, coalesce(lag(gd) OVER turns, 0) AS gd
    FROM team_appearances a JOIN running_table USING (match_id, side) JOIN recent_form USING (match_id, side)
    WINDOW turns AS (PARTITION BY a.league_id, a.season_start, a.division, a.team ORDER BY a.matchday, match_id, side DESC)
    QUALIFY row_number() OVER (PARTITION BY a.league_id, a.season, a.division, a.matchday, a.team ORDER BY match_id, side DESC) = 1
)
SELECT m.match_id, m.league_id, m.season, m.division, m.matchday, repaired_date AS match_date, home_team, away_team, score,
       home_goals, away_goals, result, season_start,
       h.ranking AS home_ranking, h.pts AS home_pts, h.gd AS home_gd, a.ranking AS away_ranking, a.pts AS away_pts, a.gd AS away_gd,
       coalesce(h.goal_form, 0) AS hgd_last5, coalesce(a.goal_form, 0) AS agd_last5,
       coalesce(h.points_form, 0) AS hpts_last5, coalesce(a.points_form, 0) AS apts_last5,
       coalesce(hist_home_win_ratio, 0.5) AS hist_home_win_ratio, coalesce(hist_away_win_ratio, 0.5) AS hist_away_win_ratio
FROM keyed_matches m
JOIN head_to_head_ratios USING (match_id)
JOIN states h ON (h.league_id, h.season, h.division, h.matchday, h.team) = (m.league_id, m.season, m.division, m.matchday, home_team)
JOIN states a ON (a.league_id, a.season, a.division, a.matchday, a.team) = (m.league_id, m.season, m.division, m.matchday, away_team)

WITH inputs AS (
    SELECT match_id, match_id IN (SELECT match_id FROM training_matches) AS is_training,
           season_enc AS season, division, matchday, home_team_enc AS home_team, away_team_enc AS away_team,
           coalesce(season_start, 0) AS season_start, home_ranking, home_pts, home_gd, away_ranking, away_pts, away_gd,
           hgd_last5, agd_last5, hpts_last5, apts_last5, hist_home_win_ratio, hist_away_win_ratio
    FROM match_features JOIN target_encode USING (match_id)
), shifted AS (
    SELECT match_id, is_training,
           COLUMNS(* EXCLUDE (match_id, is_training))::DOUBLE - min(COLUMNS(* EXCLUDE (match_id, is_training))) FILTER (is_training) OVER ()
    FROM inputs
)
SELECT match_id,
       COLUMNS(* EXCLUDE (match_id, is_training))
           / coalesce(nullif(max(COLUMNS(* EXCLUDE (match_id, is_training))) FILTER (is_training) OVER (), 0), 1)
FROM shifted

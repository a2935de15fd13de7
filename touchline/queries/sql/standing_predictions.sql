SELECT league_id, season, division, matchday, home_team, away_team, arg_max(pred, prediction_id) AS pred
FROM stored_predictions
GROUP BY ALL

WITH records AS (
    SELECT league_id, season, division, matchday, strftime(match_date, '%m-%d-%Y') AS match_date, NULL::VARCHAR AS match_time,
           home_team, away_team, score, CASE prediction WHEN 0 THEN '1' WHEN 1 THEN '2' ELSE 'X' END AS pred, confidence
    FROM scored_fixtures
    WHERE home_team IS NOT NULL AND away_team IS NOT NULL
    QUALIFY scored_id = max(scored_id) OVER (PARTITION BY league_id, season, division, matchday, home_team, away_team)
)
SELECT * FROM records
UNION ALL
SELECT * EXCLUDE (prediction_id)
FROM stored_predictions ANTI JOIN records USING (league_id, season, division, matchday, home_team, away_team)

SELECT league_id, season, division, matchday, count(*) AS n_settled,
       count(*) FILTER (pred = ['1', '2', 'X'][result + 1]) AS n_correct, n_correct / n_settled AS accuracy
FROM stream_latest_fixtures
JOIN parsed_scores USING (score)
JOIN standing_predictions USING (league_id, season, division, matchday, home_team, away_team)
WHERE result IS NOT NULL
GROUP BY league_id, season, division, matchday

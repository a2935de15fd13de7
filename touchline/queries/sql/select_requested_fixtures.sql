SELECT request_id, (count(match_id) OVER (PARTITION BY request_id ORDER BY m.matchday, match_id))::INT AS fixture_no,
       if(match_id IS NULL, 'not_found', 'found') AS status, match_id, m.matchday, home_team, away_team
FROM prediction_requests r
LEFT JOIN keyed_matches m ON m.league_id = r.league_id AND m.season = r.season AND m.division = r.division
    AND (r.matchday IS NULL OR m.matchday = r.matchday)

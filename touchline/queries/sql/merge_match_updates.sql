SELECT match_id, league_id, season, division, matchday,
       if(update_id IS NULL, m.match_date, u.match_date) AS match_date,
       if(update_id IS NULL, m.match_time, u.match_time) AS match_time,
       home_team, away_team, if(update_id IS NULL, m.score, u.score) AS score,
       CASE WHEN match_id IS NULL THEN 'inserted'
            WHEN update_id IS NOT NULL AND (m.match_date, m.match_time, m.score) IS DISTINCT FROM (u.match_date, u.match_time, u.score)
            THEN 'updated' ELSE 'kept' END AS merge_action
FROM league_matches m FULL JOIN stream_latest_fixtures u USING (league_id, season, division, matchday, home_team, away_team)

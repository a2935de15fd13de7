SELECT league_id, season, division, team, n.gf, n.gd, n.pts, n.ranking, o.pts AS old_pts, o.ranking AS old_ranking
FROM updated_league_tables n
SEMI JOIN stream_latest_fixtures USING (league_id, season, division)
LEFT JOIN league_tables o USING (league_id, season, division, team)

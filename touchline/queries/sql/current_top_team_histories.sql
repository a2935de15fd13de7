SELECT * FROM rank_histories SEMI JOIN current_top_teams USING (league_id, team)

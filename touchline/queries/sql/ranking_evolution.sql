SELECT watchlist_id, h.* FROM rank_histories h JOIN team_watchlists w ON w.league_id = h.league_id AND list_contains(w.teams, h.team)

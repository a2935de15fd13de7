SELECT league_id, division, team, sum(gf)::BIGINT AS scored, sum(ga)::BIGINT AS conceded FROM played_appearances GROUP BY ALL

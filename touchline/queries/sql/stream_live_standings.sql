SELECT league_id, division, ranking, team, gf, ga, gd, w, l, t, pts FROM updated_league_tables WHERE season = '2021-2022'

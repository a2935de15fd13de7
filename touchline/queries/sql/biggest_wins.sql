SELECT league_id, (row_number() OVER (PARTITION BY league_id ORDER BY gf - ga DESC, match_id))::INT AS ranking,
       match_id, match_date, season, division, team AS winner, opponent AS loser, score, gf - ga AS goal_diff
FROM played_appearances
WHERE outcome = 'W'
QUALIFY ranking <= 10

WITH totals AS (
    SELECT match_id, side, league_id, season_start, division, matchday, team,
           if(result IS NULL, NULL, sum(gf) OVER so_far)::BIGINT AS gf, if(result IS NULL, NULL, sum(ga) OVER so_far)::BIGINT AS ga,
           count(*) FILTER (outcome = 'W') OVER so_far AS w, count(*) FILTER (outcome = 'L') OVER so_far AS l,
           count(*) FILTER (outcome = 'T') OVER so_far AS t
    FROM team_appearances
    WINDOW so_far AS (PARTITION BY league_id, season_start, division, team ORDER BY matchday, match_id, side DESC)
)
SELECT match_id, side, league_id, season_start, division, matchday, team, gf, ga, gf - ga AS gd, w, l, t, 3 * w + t AS pts,
       if(gf IS NULL, NULL, dense_rank() OVER (
           PARTITION BY league_id, season_start, division, matchday, gf IS NULL ORDER BY pts * 1000 + gd * 10 + gf DESC
       ))::INT AS ranking
FROM totals

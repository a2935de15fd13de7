WITH totals AS (
    SELECT league_id, season, division, matchday, team,
           (sum(gf) OVER so_far)::BIGINT AS gf, (sum(ga) OVER so_far)::BIGINT AS ga, (sum(gf - ga) OVER so_far)::BIGINT AS gd,
           count(*) FILTER (outcome = 'W') OVER so_far AS w, count(*) FILTER (outcome = 'L') OVER so_far AS l,
           count(*) FILTER (outcome = 'T') OVER so_far AS t, (sum(points) OVER so_far)::BIGINT AS pts,
           list_reverse(list(outcome) OVER (so_far ROWS 4 PRECEDING)) AS last_5
    FROM played_appearances
    WINDOW so_far AS (PARTITION BY league_id, season, division, team ORDER BY matchday, match_id, side DESC)
)
SELECT league_id, season, division, matchday,
       (row_number() OVER (PARTITION BY league_id, season, division, matchday ORDER BY pts DESC, gd DESC, gf DESC, team))::INT AS ranking,
       team, gf, ga, gd, w, l, t, pts, last_5
FROM totals

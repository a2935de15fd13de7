SELECT league_id, season, division,
       (row_number() OVER (PARTITION BY league_id, season, division ORDER BY pts DESC, gd DESC, gf DESC, team))::INT AS ranking,
       team, gf, ga, gd, w, l, t, pts
FROM (
    SELECT league_id, season, division, team, sum(gf)::BIGINT AS gf, sum(ga)::BIGINT AS ga, sum(gf - ga)::BIGINT AS gd,
           count(*) FILTER (outcome = 'W') AS w, count(*) FILTER (outcome = 'L') AS l, count(*) FILTER (outcome = 'T') AS t,
           sum(points)::BIGINT AS pts
    FROM played_appearances
    GROUP BY ALL
)

-- The league tables of the match table with the feed merged in.
WITH sides AS (
    SELECT league_id, season, division, unnest([home_team, away_team]) AS team,
           unnest([home_goals, away_goals]) AS f, unnest([away_goals, home_goals]) AS a
    FROM merge_match_updates JOIN parsed_scores USING (score)
    WHERE season || division || matchday || home_team || away_team || result IS NOT NULL
), totals AS (
    SELECT league_id, season, division, team, sum(f)::BIGINT AS gf, sum(a)::BIGINT AS ga, gf - ga AS gd,
           count(*) FILTER (f > a) AS w, count(*) FILTER (f < a) AS l, count(*) FILTER (f = a) AS t, 3 * w + t AS pts
    FROM sides
    GROUP BY league_id, season, division, team
)
SELECT *, (row_number() OVER (PARTITION BY league_id, season, division ORDER BY pts DESC, gd DESC, gf DESC, team))::INT AS ranking
FROM totals

WITH contests AS (
    SELECT * FROM played_appearances WHERE team <> opponent
), members AS (
    SELECT watchlist_id, league_id, teams, unnest(list_distinct(teams)) AS team FROM team_watchlists
), met AS (
    SELECT watchlist_id, league_id, team, opponent, outcome, gf, ga, list_contains(teams, opponent) AS listed
    FROM members LEFT JOIN contests USING (league_id, team)
), totals AS (
    SELECT watchlist_id, league_id, team, count(opponent) > 0 AS known, count(*) FILTER (listed) AS games,
           count(*) FILTER (listed AND outcome = 'W') AS w, count(*) FILTER (listed AND outcome = 'L') AS l,
           count(*) FILTER (listed AND outcome = 'T') AS t,
           coalesce(sum(gf) FILTER (listed), 0)::BIGINT AS gf, coalesce(sum(ga) FILTER (listed), 0)::BIGINT AS ga
    FROM met
    GROUP BY watchlist_id, league_id, team
)
SELECT *, 3 * w + t AS pts,
       if(known, row_number() OVER (PARTITION BY watchlist_id, known
                                    ORDER BY 3 * w + t DESC, gf - ga DESC, gf DESC, team), NULL)::INT AS ranking
FROM totals

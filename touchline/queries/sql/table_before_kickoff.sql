WITH before AS (
    SELECT a.match_id, a.side, count(b.match_id) AS games, coalesce(sum(b.points), 0)::BIGINT AS pts,
           coalesce(sum(b.gf - b.ga), 0)::BIGINT AS gd
    FROM team_appearances a
    LEFT JOIN played_appearances b ON a.league_id = b.league_id AND a.season = b.season AND a.division = b.division
        AND a.team = b.team AND b.repaired_date < a.repaired_date
    GROUP BY ALL
)
SELECT m.match_id, league_id, repaired_date AS match_date, h.games AS home_games, h.pts AS home_pts, h.gd AS home_gd,
       a.games AS away_games, a.pts AS away_pts, a.gd AS away_gd
FROM keyed_matches m
JOIN before h ON h.match_id = m.match_id AND h.side = 'home'
JOIN before a ON a.match_id = m.match_id AND a.side = 'away'
WHERE repaired_date IS NOT NULL

WITH RECURSIVE links AS (
    SELECT DISTINCT league_id, season, division, team, opponent FROM team_appearances
), reach AS (
    SELECT league_id, season, division, team, team AS other FROM links
    UNION
    SELECT r.league_id, r.season, r.division, r.team, l.opponent
    FROM reach r JOIN links l ON (l.league_id, l.season, l.division, l.team) = (r.league_id, r.season, r.division, r.other)
), grouped AS (
    SELECT league_id, season, division, team, min(other) AS group_team, count(*) AS group_size FROM reach GROUP BY ALL
)
SELECT *, count(DISTINCT group_team) OVER (PARTITION BY league_id, season, division) AS n_groups FROM grouped

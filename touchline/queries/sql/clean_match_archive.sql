WITH spellings AS (
    SELECT league_id, team, count(*) AS n
    FROM (SELECT league_id, unnest([home_team, away_team]) AS team FROM league_matches)
    WHERE trim(team, ' ') <> ''
    GROUP BY ALL
), usual AS (
    SELECT league_id, team,
           first(team) OVER (PARTITION BY league_id, nfc_normalize(upper(trim(team, ' '))) ORDER BY n DESC, team) AS name
    FROM spellings
), repaired AS (
    SELECT match_id, m.league_id,
           nullif(regexp_extract(m.season, '[0-9]{4}'), '') AS digits, digits || '-' || (digits::INT + 1) AS season,
           division, matchday, home.name AS home_team, away.name AS away_team, score, result IS NOT NULL AS is_played
    FROM parsed_matches m
    LEFT JOIN usual home ON home.league_id = m.league_id AND home.team = m.home_team
    LEFT JOIN usual away ON away.league_id = m.league_id AND away.team = m.away_team
)
SELECT * EXCLUDE (digits, is_played),
       CASE WHEN season || division || matchday || home_team || away_team IS NULL THEN 'missing_key'
            WHEN home_team = away_team THEN 'self_match'
            WHEN row_number() OVER (PARTITION BY league_id, season, division, matchday, home_team, away_team
                                    ORDER BY is_played DESC, match_id DESC) > 1 THEN 'duplicate'
            ELSE 'kept' END AS status
FROM repaired

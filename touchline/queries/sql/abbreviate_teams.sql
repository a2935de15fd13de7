-- DuckDB's upper() maps one letter to one letter, so the sharp s is spelled out first.
WITH names AS (
    SELECT league_id, team,
           regexp_replace(regexp_replace(upper(replace(team, 'ß', 'ss')), '^REAL ', ''), '^(SD|CA|FC) ', '') AS short_name
    FROM (SELECT league_id, home_team AS team FROM league_matches UNION SELECT league_id, away_team FROM league_matches)
    WHERE team IS NOT NULL
), coded AS (
    SELECT league_id, team, coalesce(team_code, short_name[:3]) AS team_code FROM names LEFT JOIN team_codes USING (short_name)
)
SELECT *, count(*) OVER (PARTITION BY league_id, team_code) > 1 AS collides FROM coded

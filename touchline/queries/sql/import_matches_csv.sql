WITH split AS (
    SELECT line_id, league_id,
           CASE WHEN line_text || ',' SIMILAR TO '(([^,"]*|"([^"]|"")*"),){8}'
                THEN [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
                      FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] END AS fields
    FROM match_csv_lines
    WHERE line_text NOT IN ('', 'season,division,matchday,date,time,home_team,away_team,score')
), checked AS (
    SELECT line_id, league_id,
           CASE WHEN coalesce(fields[2], '0') SIMILAR TO '[0-9]{1,9}' AND coalesce(fields[3], '0') SIMILAR TO '[0-9]{1,9}'
                THEN fields END AS f
    FROM split
)
SELECT line_id, league_id, f[1] AS season, f[2]::INT AS division, f[3]::INT AS matchday, f[4] AS match_date,
       f[5] AS match_time, f[6] AS home_team, f[7] AS away_team, f[8] AS score,
       CASE WHEN f IS NULL THEN 'malformed'
            WHEN f[1] || f[2] || f[3] || f[6] || f[7] IS NULL THEN 'missing_key' ELSE 'ok' END AS status
FROM checked

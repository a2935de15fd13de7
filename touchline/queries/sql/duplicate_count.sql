SELECT league_id, count(*) AS n_rows,
       count(*) - count(DISTINCT (season, division, matchday, repaired_date, home_team, away_team, score)) AS n_duplicates
FROM parsed_matches
GROUP BY league_id

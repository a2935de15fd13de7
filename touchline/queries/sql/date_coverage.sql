SELECT league_id, min(repaired_date) AS first_date, max(repaired_date) AS last_date,
       min(repaired_date) FILTER (score IS NULL) AS first_unscored_date,
       max(repaired_date) FILTER (score IS NULL) AS last_unscored_date
FROM parsed_matches
GROUP BY league_id

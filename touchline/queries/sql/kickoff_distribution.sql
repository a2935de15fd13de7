SELECT league_id, season, left(clock::VARCHAR, 5) AS hour_label, count(*) AS n
FROM played_matches
WHERE repaired_date IS NOT NULL AND clock IS NOT NULL
GROUP BY ALL

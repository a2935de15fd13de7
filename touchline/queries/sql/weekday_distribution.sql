SELECT league_id, season, dayname(repaired_date) AS weekday, isodow(repaired_date)::INT AS weekday_no, count(*) AS n
FROM played_matches
WHERE repaired_date IS NOT NULL AND clock IS NOT NULL
GROUP BY ALL

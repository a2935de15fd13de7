WITH labelled AS (
    SELECT m.*, t.result AS label, avg(t.result) OVER () AS prior FROM keyed_matches m LEFT JOIN training_matches t USING (match_id)
)
SELECT match_id,
       if(count(label) OVER s > 1, (sum(label) OVER s + prior) / (count(label) OVER s + 1), prior) AS season_enc,
       if(count(label) OVER h > 1, (sum(label) OVER h + prior) / (count(label) OVER h + 1), prior) AS home_team_enc,
       if(count(label) OVER a > 1, (sum(label) OVER a + prior) / (count(label) OVER a + 1), prior) AS away_team_enc
FROM labelled
WHERE prior IS NOT NULL
WINDOW s AS (PARTITION BY league_id, season), h AS (PARTITION BY league_id, home_team), a AS (PARTITION BY league_id, away_team)

SELECT league_id, season, division, matchday, home_team, away_team, update_id, scraped_at, match_date, match_time, score,
       count(DISTINCT update_id) OVER fixture AS n_versions
FROM match_updates
WHERE season IS NOT NULL AND division IS NOT NULL AND matchday IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
WINDOW fixture AS (PARTITION BY league_id, season, division, matchday, home_team, away_team)
QUALIFY row_number() OVER (fixture ORDER BY scraped_at DESC, update_id DESC) = 1

SELECT league_id, scraped_at::DATE AS feed_day, count(*) AS n_updates, count(*) FILTER (NOT has_key) AS n_missing_key,
       count(*) FILTER (has_key AND score IS NULL) AS n_no_score, count(result) FILTER (has_key) AS n_played,
       n_updates - n_missing_key - n_no_score - n_played AS n_bad_score
FROM (SELECT DISTINCT *, season || division || matchday || home_team || away_team IS NOT NULL AS has_key FROM match_updates)
LEFT JOIN parsed_scores USING (score)
GROUP BY league_id, feed_day

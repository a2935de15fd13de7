SELECT model_id, least(floor(confidence * 10), 9)::INT AS band, count(*) AS n, count(*) FILTER (guess = result) AS n_correct,
       n_correct / n AS hit_rate, avg(confidence) AS mean_confidence
FROM evaluated_fixtures
WHERE confidence BETWEEN 0 AND 1
GROUP BY model_id, band

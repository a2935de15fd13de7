SELECT result, count(*) AS n, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS weight FROM training_matches GROUP BY result

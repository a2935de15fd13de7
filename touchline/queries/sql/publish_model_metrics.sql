SELECT model_id, training_seasons, if(len(seasons) = 0, '', array_to_string(seasons, ', ')) AS season_list,
       count(result) AS n_evaluated, count(*) FILTER (guess = result) AS n_correct, avg((guess = result)::INT) AS accuracy
FROM spec_seasons LEFT JOIN evaluated_fixtures USING (model_id)
GROUP BY model_id, training_seasons, seasons

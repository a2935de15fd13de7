SELECT *, if(prediction IN (0, 1), prediction, 2) AS guess FROM scored_fixtures JOIN parsed_scores USING (score) WHERE result IS NOT NULL

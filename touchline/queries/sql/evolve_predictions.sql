SELECT * FROM legacy_predictions UNION ALL BY NAME SELECT * EXCLUDE (prediction_id) FROM stored_predictions

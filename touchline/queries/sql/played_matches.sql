SELECT * FROM keyed_matches WHERE result IS NOT NULL

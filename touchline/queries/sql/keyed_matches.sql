SELECT * FROM parsed_matches WHERE has_key

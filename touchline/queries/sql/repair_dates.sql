SELECT match_id, repaired_date, pivot_date FROM parsed_matches

SELECT match_id, repaired_date + clock AS kickoff, dayname(kickoff) AS weekday,
       hour(kickoff) + minute(kickoff) / 60 AS kickoff_hour, strftime(kickoff, '%H:%M') AS hour_label
FROM parsed_matches

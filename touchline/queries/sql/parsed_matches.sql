-- Every match row with all that can be read from its raw text.
SELECT * EXCLUDE (d, t),
       season IS NOT NULL AND division IS NOT NULL AND matchday IS NOT NULL
           AND home_team IS NOT NULL AND away_team IS NOT NULL AS has_key,
       try(make_date(d[3] + CASE WHEN [d[3], d[1], d[2]] <= [25, 1, 1] THEN 2000 ELSE 1900 END, d[1], d[2])) AS repaired_date,
       try(make_date(d[3] + CASE WHEN d[3] <= 21 THEN 2000 ELSE 1900 END, d[1], d[2])) AS pivot_date,
       CASE WHEN t.half = '' AND t.h::INT <= 23 THEN make_time(t.h::INT, t.m::INT, 0)
            WHEN t.half <> '' AND t.h::INT BETWEEN 1 AND 12 THEN strptime(match_time, '%I:%M %p')::TIME END AS clock,
       CASE WHEN regexp_split_to_array(season, '[-/]')[1] SIMILAR TO ' *[0-9]{1,9} *'
            THEN trim(regexp_split_to_array(season, '[-/]')[1])::INT END AS season_start
FROM (
    SELECT *,
           CASE WHEN match_date SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}' THEN string_split(match_date, '/')::INT[] END AS d,
           CASE WHEN match_time SIMILAR TO '[0-9]{1,2}:[0-5][0-9]( AM| PM)?'
                THEN regexp_extract(match_time, '([0-9]+):([0-9]+) ?(.*)', ['h', 'm', 'half']) END AS t
    FROM league_matches LEFT JOIN parsed_scores USING (score)
)

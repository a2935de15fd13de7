-- Every score text that occurs anywhere, with its goals and outcome class.
SELECT *, CASE sign(home_goals - away_goals) WHEN 1 THEN 0 WHEN -1 THEN 1 WHEN 0 THEN 2 END AS result
FROM (
    SELECT score,
           CASE WHEN len(sides) <= 2 AND sides[1] SIMILAR TO ' *[0-9]{1,3} *' THEN trim(sides[1])::INT END AS home_goals,
           CASE WHEN len(sides) = 2 AND sides[2] SIMILAR TO ' *[0-9]{1,3} *' THEN trim(sides[2])::INT END AS away_goals
    FROM (
        SELECT score, string_split(score, ':') AS sides
        FROM (SELECT score FROM league_matches UNION SELECT score FROM match_updates UNION SELECT score FROM scored_fixtures)
    )
)

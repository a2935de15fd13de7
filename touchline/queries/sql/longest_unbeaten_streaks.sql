SELECT league_id, (row_number() OVER (PARTITION BY league_id ORDER BY streak DESC, team))::INT AS ranking,
       team, streak, start_date, end_date,
       team || ' (' || strftime(start_date, '%d/%m/%Y') || ' - ' || strftime(end_date, '%d/%m/%Y') || ')' AS label
FROM (SELECT DISTINCT ON (league_id, team) * FROM unbeaten_streaks ORDER BY streak DESC, defeats_before)
QUALIFY ranking <= 15

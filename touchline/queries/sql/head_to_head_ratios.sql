WITH paired AS (
    SELECT *, list_sort([home_team, away_team]) AS pair, [home_team, away_team][result + 1] AS winner FROM keyed_matches
)
SELECT a.match_id, a.league_id, count(b.match_id) AS meetings,
       count(*) FILTER (b.winner = a.home_team) AS home_wins, count(*) FILTER (b.winner = a.away_team) AS away_wins,
       home_wins / nullif(meetings, 0) AS hist_home_win_ratio, away_wins / nullif(meetings, 0) AS hist_away_win_ratio
FROM paired a
LEFT JOIN paired b ON b.league_id = a.league_id AND b.pair = a.pair AND b.season_start >= a.season_start - 5
    AND (b.season_start, b.matchday, b.division, b.match_id) < (a.season_start, a.matchday, a.division, a.match_id)
GROUP BY a.match_id, a.league_id

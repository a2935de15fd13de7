WITH numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY league_id, season_start, division, team) AS campaign,
           row_number() OVER (ORDER BY league_id, season_start, division, team, matchday, match_id, side DESC) AS place
    FROM team_appearances
)
SELECT a.match_id, a.side, a.league_id, a.team, count(b.points)::INT AS n_played,
       avg(b.gf - b.ga) AS goal_form, avg(b.points) AS points_form
FROM numbered a LEFT JOIN numbered b ON b.campaign = a.campaign AND b.place BETWEEN a.place - 5 AND a.place - 1
GROUP BY ALL

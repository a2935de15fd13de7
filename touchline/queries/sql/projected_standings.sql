SELECT *, (row_number() OVER (PARTITION BY league_id, division ORDER BY projected_pts DESC, gd DESC, gf DESC, team))::INT AS ranking
FROM (
    SELECT league_id, division, team, coalesce(sum(points), 0)::BIGINT AS pts, coalesce(sum(gf - ga), 0)::BIGINT AS gd,
           sum(if(result IS NULL, 0, gf))::BIGINT AS gf,
           3 * count(*) FILTER (result IS NULL AND pred = if(side = 'home', '1', '2'))
               + count(*) FILTER (result IS NULL AND pred = 'X') AS predicted_pts,
           count(*) FILTER (result IS NULL AND coalesce(pred, '') NOT IN ('1', '2', 'X')) AS n_open,
           pts + predicted_pts AS projected_pts
    FROM team_appearances LEFT JOIN standing_predictions USING (league_id, season, division, matchday, home_team, away_team)
    WHERE season = '2021-2022'
    GROUP BY league_id, division, team
)

SELECT league_id, elevator_rank, total_moves, team, season, season_start, division, ranking, adj_ranking
FROM (
    SELECT *, (row_number() OVER (PARTITION BY league_id ORDER BY total_moves DESC, team))::INT AS elevator_rank
    FROM promotions_relegations
)
JOIN rank_histories USING (league_id, team)
WHERE elevator_rank <= 5

SELECT league_id, team, count(*) FILTER (is_member AND NOT was_member) AS promotions,
       count(*) FILTER (was_member AND NOT is_member) AS relegations, promotions + relegations AS total_moves
FROM top_division_membership
GROUP BY league_id, team

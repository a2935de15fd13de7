SELECT league_id, team, min(season_start) AS first_start, max(season_start) AS last_start, count(*) AS n_seasons,
       min(best_ranking) AS best_ranking, sum(titles)::BIGINT AS titles, bool_or(is_last) AS ongoing
FROM (
    SELECT *, count(*) FILTER (NOT is_member) OVER (PARTITION BY league_id, team ORDER BY season_start) AS absences
    FROM top_division_membership
)
WHERE is_member
GROUP BY league_id, team, absences

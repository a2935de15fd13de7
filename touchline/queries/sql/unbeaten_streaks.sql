SELECT league_id, team, defeats_before, min(pivot_date) AS start_date, max(pivot_date) AS end_date, count(*) AS streak
FROM (
    SELECT *, count(*) FILTER (outcome = 'L') OVER (PARTITION BY league_id, team ORDER BY pivot_date, match_id, side DESC) AS defeats_before
    FROM played_appearances
    WHERE pivot_date IS NOT NULL
)
WHERE outcome <> 'L'
GROUP BY ALL

WITH written AS (
    SELECT 'result_distribution' AS report, league_id FROM result_distribution
    UNION ALL SELECT 'top_goal_teams', league_id FROM top_goal_teams
    UNION ALL SELECT 'biggest_wins', league_id FROM biggest_wins
    UNION ALL SELECT 'weekday_distribution', league_id FROM weekday_distribution
    UNION ALL SELECT 'kickoff_distribution', league_id FROM kickoff_distribution
    UNION ALL SELECT 'cross_result_cells', league_id FROM cross_result_cells
    UNION ALL SELECT 'rivalry_records', league_id FROM rivalry_records
    UNION ALL SELECT 'longest_unbeaten_streaks', league_id FROM longest_unbeaten_streaks
    UNION ALL SELECT 'final_standings', league_id FROM final_standings
    UNION ALL SELECT 'current_top_team_histories', league_id FROM current_top_team_histories
    UNION ALL SELECT 'elevator_teams', league_id FROM elevator_teams
    UNION ALL SELECT 'matchday_standings', league_id FROM matchday_standings
), expected AS (
    SELECT league_id,
           unnest(['result_distribution', 'top_goal_teams', 'biggest_wins', 'weekday_distribution', 'kickoff_distribution',
                   'cross_result_cells', 'rivalry_records', 'longest_unbeaten_streaks', 'final_standings',
                   'current_top_team_histories', 'elevator_teams', 'matchday_standings']) AS report
    FROM (SELECT DISTINCT league_id FROM league_matches)
)
SELECT report, league_id, count(written.report) AS n_rows FROM expected LEFT JOIN written USING (report, league_id) GROUP BY ALL

SELECT league_id, season_start, team, previous_start, if(is_member, 'promoted', 'relegated') AS direction
FROM top_division_membership
WHERE is_member <> was_member

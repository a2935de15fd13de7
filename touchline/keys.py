"""Key columns that identify a team, a league table, a matchday and a fixture."""

TEAM_KEY = ["league_id", "team"]
TABLE_KEY = ["league_id", "season", "division"]
MATCHDAY_KEY = [*TABLE_KEY, "matchday"]
FIXTURE_KEY = [*MATCHDAY_KEY, "home_team", "away_team"]

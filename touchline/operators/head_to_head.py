"""Recent head-to-head results between a fixture's two teams, home or away and in any division."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_divide

from touchline.functions.scores import AWAY_WIN, HOME_WIN
from touchline.functions.teams import sorted_team_pair
from touchline.operators.cleaning import parse_fixtures
from touchline.plans.windows import Windows, apply_per_group

# The lookback covers the current season to date and this many preceding start years.
HISTORY_YEARS = 5
RATIO_COLUMNS = ["hist_home_win_ratio", "hist_away_win_ratio"]
TEAM_PAIR_KEY = ["league_id", "team_a", "team_b"]

_WINNER_EXPR = (
    f"CASE result WHEN {HOME_WIN} THEN home_team WHEN {AWAY_WIN} THEN away_team END"
)
# Draws and unplayed fixtures also count as meetings.
_COUNT_CONDITIONS = {
    "meetings": "true",
    "a_wins": f"team_a <=> {_WINNER_EXPR}",
    "b_wins": f"team_b <=> {_WINNER_EXPR}",
}


def head_to_head_ratios(matches: DataFrame) -> DataFrame:
    """Compute the recent meeting count and each team's win ratio for every fixture with a complete key."""
    df = apply_per_group(
        parse_fixtures(matches).withColumns(sorted_team_pair()),
        TEAM_PAIR_KEY,
        with_head_to_head,
    )
    return df.select(
        "match_id", "league_id", "meetings", "home_wins", "away_wins", *RATIO_COLUMNS
    )


def with_head_to_head(paired: DataFrame, windows: Windows) -> DataFrame:
    """Add ``meetings``, ``home_wins``, ``away_wins`` and the two win ratios, which are null with no prior meetings."""
    with_counts = _count_earlier_meetings(paired, windows)
    wins = {
        f"{side}_wins": expr(f"if({side}_team = team_a, a_wins, b_wins)")
        for side in ("home", "away")
    }
    ratios = {
        ratio_column: try_divide(wins_column, "meetings")
        for ratio_column, wins_column in zip(RATIO_COLUMNS, wins)
    }
    return with_counts.withColumns(wins).withColumns(ratios)


def _count_earlier_meetings(df: DataFrame, windows: Windows) -> DataFrame:
    """Count meetings and wins over past seasons and the season to date, excluding the current fixture.

    Uses two windows to avoid a self-join.
    """

    def build_count_exprs(prefix: str) -> dict:
        return {
            f"{prefix}_{name}": expr(f"count_if({condition})")
            for name, condition in _COUNT_CONDITIONS.items()
        }

    df = windows.running(
        df,
        [*TEAM_PAIR_KEY, "season_start"],
        ["matchday", "division", "match_id"],
        build_count_exprs("season"),
    )
    df = windows.earlier(
        df, TEAM_PAIR_KEY, "season_start", HISTORY_YEARS, build_count_exprs("past")
    )
    return df.withColumns(
        {
            name: expr(
                f"if(season_start IS NULL, 0, past_{name} + season_{name} - int({condition}))"
            )
            for name, condition in _COUNT_CONDITIONS.items()
        }
    )

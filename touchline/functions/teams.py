"""Column expressions for team names."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import collate, greatest, least, regexp_replace

# Prefixes stripped from short names: an optional "REAL", then at most one club type abbreviation.
_CLUB_PREFIX_PATTERN = r"\A(?:REAL )?(?:SD |CA |FC )?"


def short_name(team: Column) -> Column:
    """Uppercase a team name and strip its club prefixes. The result does not depend on the JVM locale."""
    upper = F.upper(collate(team, "UNICODE")).cast("string")
    return regexp_replace(upper, _CLUB_PREFIX_PATTERN, "")


def sorted_team_pair() -> dict[str, Column]:
    """Return a fixture's teams as ``team_a`` and ``team_b``, sorted by name regardless of home or away."""
    return {
        "team_a": least("home_team", "away_team"),
        "team_b": greatest("home_team", "away_team"),
    }

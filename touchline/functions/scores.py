"""Derive goals, outcomes and points from a score such as ``2:1``."""

from pyspark.sql import Column
from pyspark.sql.functions import count_if, get, lit, substring_index, when

# Outcome classes and their football pools symbols. Note that class 1 is an away win, but symbol "1" is a home win.
HOME_WIN, AWAY_WIN, DRAW = 0, 1, 2
RESULT_CLASSES = (HOME_WIN, AWAY_WIN, DRAW)
RESULT_SYMBOLS = ("1", "2", "X")

WIN_POINTS, TIE_POINTS = 3, 1

_GOALS_PATTERN = " *[0-9]{1,3} *"


def is_played(score: Column) -> Column:
    """Return whether both sides of the score are numeric, or null for a null score."""
    return score.rlike(rf"\A{_GOALS_PATTERN}:{_GOALS_PATTERN}\z")


def parse_played_goals(score: Column) -> tuple[Column, Column]:
    """Parse home and away goals from a score that satisfies :func:`is_played`."""
    return substring_index(score, ":", 1).try_cast("int"), substring_index(
        score, ":", -1
    ).try_cast("int")


def parse_goals(score: Column) -> tuple[Column, Column]:
    """Parse home and away goals independently from any string. A value without a colon is parsed as home goals."""
    home, away = parse_played_goals(score)
    return when(score.rlike(rf"\A{_GOALS_PATTERN}(?::[^:]*)?\z"), home), when(
        score.rlike(rf"\A[^:]*:{_GOALS_PATTERN}\z"), away
    )


def result_class(home: Column, away: Column) -> Column:
    """Return the outcome class for the home and away goals, or null if either is null."""
    return (
        when(home > away, HOME_WIN).when(home < away, AWAY_WIN).when(home == away, DRAW)
    )


def normalize_result_class(code: Column) -> Column:
    """Normalize a predicted class code, mapping unknown codes and nulls to a draw."""
    return when(code.isin(HOME_WIN, AWAY_WIN), code).otherwise(DRAW)


def result_symbol(code: Column) -> Column:
    """Map a class code to its football pools symbol. Unknown codes map to a draw and nulls are preserved."""
    return when(
        code.isNotNull(), get(lit(list(RESULT_SYMBOLS)), normalize_result_class(code))
    )


def outcome(goal_diff: Column) -> Column:
    """Map a team's goal difference to ``W``, ``L`` or ``T``. Null is treated as a tie."""
    return when(goal_diff > 0, "W").when(goal_diff < 0, "L").otherwise("T")


def points(goal_diff: Column) -> Column:
    """Map a team's goal difference to the points earned. Nulls are preserved."""
    return (
        when(goal_diff > 0, WIN_POINTS)
        .when(goal_diff == 0, TIE_POINTS)
        .when(goal_diff < 0, 0)
    )


def outcome_counts(result: Column) -> list[Column]:
    """Return aggregate expressions for ``home_wins``, ``away_wins`` and ``draws``."""
    names = ("home_wins", "away_wins", "draws")
    return [
        count_if(result == code).alias(name)
        for code, name in zip(RESULT_CLASSES, names)
    ]

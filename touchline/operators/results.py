"""All-time reports on played matches: outcomes, goals, biggest wins and rivalries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    try_multiply,
    when,
)

from touchline.defaults import TOP_DIVISION
from touchline.functions.scores import DRAW, HOME_WIN, RESULT_SYMBOLS, outcome_counts
from touchline.functions.seasons import season_start
from touchline.functions.teams import sorted_team_pair
from touchline.keys import TEAM_KEY
from touchline.operators.cleaning import explode_appearances, filter_played_matches
from touchline.plans.relational import top_per_group
from touchline.plans.staging import materialize


def _percent(numerator: Column | str, denominator: Column | str) -> Column:
    return try_divide(try_multiply(numerator, lit(100.0)), denominator)


def result_distribution(matches: DataFrame) -> DataFrame:
    """Compute the count and percentage of home wins, away wins and draws in each league."""
    counts = (
        filter_played_matches(matches)
        .groupBy("league_id")
        .agg(
            count("*").alias("total"),
            array(*outcome_counts(col("result"))).alias("counts"),
        )
    )
    counts_by_symbol = explode(
        map_from_arrays(lit(list(RESULT_SYMBOLS)), "counts")
    ).alias("outcome", "n")
    return (
        counts.select("league_id", counts_by_symbol, "total")
        .withColumn("pct", _percent("n", "total"))
        .drop("total")
    )


def home_advantage_trend(matches: DataFrame) -> DataFrame:
    """Compute outcome percentages and mean goals per league and decade, plus the all-league home win percentage."""
    year = season_start(col("season"))
    decade_stats = materialize(
        filter_played_matches(matches)
        .groupBy("league_id", (year - year % 10).alias("decade"))
        .agg(
            count("*").alias("n"),
            *outcome_counts(col("result")),
            avg("home_goals").alias("mean_home_goals"),
            avg("away_goals").alias("mean_away_goals"),
        )
    )
    overall_stats = decade_stats.groupBy("decade").agg(
        _percent(F.sum("home_wins"), F.sum("n")).alias("overall_home_win_pct")
    )
    return decade_stats.join(overall_stats, "decade").select(
        "league_id",
        "decade",
        "n",
        _percent("home_wins", "n").alias("home_win_pct"),
        _percent("away_wins", "n").alias("away_win_pct"),
        _percent("draws", "n").alias("draw_pct"),
        "mean_home_goals",
        "mean_away_goals",
        "overall_home_win_pct",
    )


def team_goal_totals(matches: DataFrame) -> DataFrame:
    """Sum the all-time goals scored and conceded by every team in each division."""
    return (
        explode_appearances(filter_played_matches(matches))
        .groupBy("league_id", "division", "team")
        .agg(F.sum("gf").alias("scored"), F.sum("ga").alias("conceded"))
    )


def top_goal_teams(
    matches: DataFrame, n: int = 10, division: int = TOP_DIVISION
) -> DataFrame:
    """Return each league's top ``n`` teams by goals scored and top ``n`` by goals conceded in a division."""
    totals = team_goal_totals(matches.filter(col("division") == division))
    unpivoted = totals.unpivot(TEAM_KEY, ["scored", "conceded"], "measure", "goals")
    top_teams = top_per_group(
        unpivoted, ["league_id", "measure"], [desc("goals"), "team"], n
    )
    return top_teams.select("league_id", "measure", "ranking", "team", "goals")


def biggest_wins(
    matches: DataFrame, n: int = 10, within: Sequence[str] = ("league_id",)
) -> DataFrame:
    """Return the top ``n`` wins by margin per group (league by default), breaking ties by earliest loaded row."""
    wins = filter_played_matches(matches).filter(col("result") != DRAW)
    wins = wins.withColumn("goal_diff", F.abs(col("home_goals") - col("away_goals")))
    home_won = col("result") == HOME_WIN
    home = col("home_team")
    away = col("away_team")
    return top_per_group(wins, within, [desc("goal_diff"), "match_id"], n).select(
        "league_id",
        "ranking",
        "match_id",
        "match_date",
        "season",
        "division",
        when(home_won, home).otherwise(away).alias("winner"),
        when(home_won, away).otherwise(home).alias("loser"),
        "score",
        "goal_diff",
    )


def rivalry_records(matches: DataFrame) -> DataFrame:
    """Compute the all-time head-to-head record for every pair of teams that played each other.

    ``a_goals`` counts goals scored by ``team_a``; ``a_hosted_goals`` counts both teams' goals in its home matches.
    """
    a_is_home = col("home_team") == col("team_a")
    home = col("home_goals")
    away = col("away_goals")
    a_goals = when(a_is_home, home).otherwise(away)
    b_goals = when(a_is_home, away).otherwise(home)
    meetings = count("*")
    a_wins = count_if(a_goals > b_goals)
    b_wins = count_if(a_goals < b_goals)
    draws = count_if(home == away)
    return (
        filter_played_matches(matches)
        .filter(col("home_team") != col("away_team"))
        .withColumns(sorted_team_pair())
        .groupBy("league_id", "team_a", "team_b")
        .agg(
            meetings.alias("meetings"),
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            draws.alias("draws"),
            _percent(a_wins, meetings).alias("a_win_pct"),
            _percent(b_wins, meetings).alias("b_win_pct"),
            _percent(draws, meetings).alias("draw_pct"),
            F.sum(a_goals).alias("a_goals"),
            F.sum(b_goals).alias("b_goals"),
            _percent(F.sum(a_goals), F.sum(home + away)).alias("a_goal_pct"),
            F.sum(when(a_is_home, home + away).otherwise(0)).alias("a_hosted_goals"),
            F.sum(when(a_is_home, 0).otherwise(home + away)).alias("b_hosted_goals"),
        )
    )


def rivalry(matches: DataFrame, *teams: str) -> DataFrame:
    """Compute :func:`rivalry_records` for two or more teams, pushing the team filter down to the scan."""
    return rivalry_records(
        matches.filter(col("home_team").isin(*teams) & col("away_team").isin(*teams))
    )

"""Team histories across seasons, derived from final standings.

The seasons observed in a league's top division are treated as consecutive, so years without
matches do not produce promotions or relegations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from touchline.defaults import TOP_DIVISION
from touchline.functions.seasons import extract_first_year
from touchline.keys import TEAM_KEY
from touchline.plans.relational import top_per_group

_LEAGUE_YEAR_KEY = ["league_id", "season_start"]
_HISTORY_COLUMNS = [
    "team",
    "season",
    "season_start",
    "division",
    "ranking",
    "adj_ranking",
]


def _with_valid_season_start(standings: DataFrame) -> DataFrame:
    return standings.withColumn(
        "season_start", extract_first_year(col("season"))
    ).dropna(subset="season_start")


def _filter_top_division(standings: DataFrame) -> DataFrame:
    return _with_valid_season_start(standings).filter(col("division") == TOP_DIVISION)


def division_cut(standings: DataFrame) -> DataFrame:
    """Count the top-division teams in each season, which gives the rank cutoff for the next division."""
    return (
        _filter_top_division(standings)
        .groupBy(*_LEAGUE_YEAR_KEY)
        .agg(count("*").alias("first_div_teams"))
    )


def rank_histories(
    standings: DataFrame, teams: Sequence[str] | None = None
) -> DataFrame:
    """Return final ranks of ``teams`` (default: all). ``adj_ranking`` offsets lower divisions by top-division size."""
    rank_offset = when(col("division") == TOP_DIVISION, 0).otherwise(
        col("first_div_teams")
    )
    histories = (
        _with_valid_season_start(standings)
        .join(division_cut(standings), _LEAGUE_YEAR_KEY, "left")
        .withColumn("adj_ranking", (col("ranking") + rank_offset).cast("int"))
        .select("league_id", *_HISTORY_COLUMNS)
    )
    return histories if teams is None else histories.filter(col("team").isin(*teams))


def watchlist_histories(standings: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return the rank histories of the teams on each watchlist."""
    teams = watchlists.select(
        "watchlist_id", "league_id", explode(array_distinct("teams")).alias("team")
    )
    return teams.join(rank_histories(standings), TEAM_KEY).select(
        "watchlist_id", "league_id", *_HISTORY_COLUMNS
    )


def current_top_teams(standings: DataFrame) -> DataFrame:
    """Return the top-division teams of each league's latest season."""
    latest = (
        _with_valid_season_start(standings)
        .groupBy("league_id")
        .agg(F.max("season_start").alias("season_start"))
    )
    return (
        _filter_top_division(standings)
        .join(latest, _LEAGUE_YEAR_KEY, "left_semi")
        .select(*TEAM_KEY)
        .distinct()
    )


def current_top_team_histories(standings: DataFrame) -> DataFrame:
    """Return the rank histories of the teams in :func:`current_top_teams`."""
    return rank_histories(standings).join(
        current_top_teams(standings), TEAM_KEY, "left_semi"
    )


def _compute_spells(standings: DataFrame) -> DataFrame:
    """Find spells of consecutive top-division seasons, with the observed seasons just before and after each.

    Both windows have at most one row per four-digit year in each partition, which bounds their size.
    """
    top_division = _filter_top_division(standings)
    season_window = Window.partitionBy("league_id").orderBy("season_start")
    sequence_columns = {
        "season_no": row_number().over(season_window),
        "year_before": lag("season_start").over(season_window),
        "year_after": lead("season_start").over(season_window),
    }
    seasons = (
        top_division.select(*_LEAGUE_YEAR_KEY).distinct().withColumns(sequence_columns)
    )
    team_seasons = top_division.groupBy(*_LEAGUE_YEAR_KEY, "team").agg(
        F.min("ranking").alias("ranking"), count_if(col("ranking") == 1).alias("titles")
    )
    # Gaps and islands: the number of seasons a team has missed so far is constant within a spell.
    spell_id = col("season_no") - row_number().over(
        Window.partitionBy(*TEAM_KEY).orderBy("season_start")
    )
    return (
        team_seasons.join(seasons, _LEAGUE_YEAR_KEY)
        .withColumn("missed", spell_id)
        .groupBy(*TEAM_KEY, "missed")
        .agg(
            F.min("season_start").alias("first_start"),
            F.max("season_start").alias("last_start"),
            count("*").alias("n_seasons"),
            F.min("ranking").alias("best_ranking"),
            F.sum("titles").alias("titles"),
            min_by("year_before", "season_start").alias("year_before"),
            max_by("year_after", "season_start").alias("year_after"),
        )
        .drop("missed")
    )


def top_division_spells(standings: DataFrame) -> DataFrame:
    """Return each team's spells of consecutive top-division seasons, with their length, best finish and titles."""
    return (
        _compute_spells(standings)
        .withColumn("ongoing", col("year_after").isNull())
        .drop("year_before", "year_after")
    )


def division_moves(standings: DataFrame) -> DataFrame:
    """Return every top-division promotion and relegation. A debut after the first season counts as a promotion."""
    move_specs = [
        ("promoted", "year_before", "first_start"),
        ("relegated", "last_start", "year_after"),
    ]
    moves = [
        struct(
            lit(direction).alias("direction"),
            col(from_column).alias("previous_start"),
            col(to_column).alias("season_start"),
        )
        for direction, from_column, to_column in move_specs
    ]
    return (
        _compute_spells(standings)
        .select(*TEAM_KEY, inline(array(*moves)))
        .dropna(subset=["previous_start", "season_start"])
        .select(*_LEAGUE_YEAR_KEY, "team", "previous_start", "direction")
    )


def promotions_relegations(standings: DataFrame) -> DataFrame:
    """Count promotions and relegations for each team that has played in the top division."""
    return (
        _compute_spells(standings)
        .groupBy(*TEAM_KEY)
        .agg(
            count("year_before").alias("promotions"),
            count("year_after").alias("relegations"),
        )
        .withColumn("total_moves", col("promotions") + col("relegations"))
    )


def elevator_teams(standings: DataFrame, n: int = 5) -> DataFrame:
    """Return the rank histories of the ``n`` teams in each league with the most promotions and relegations."""
    order = [desc("total_moves"), "team"]
    top_movers = top_per_group(
        promotions_relegations(standings), ["league_id"], order, n, "elevator_rank"
    )
    return top_movers.join(rank_histories(standings), TEAM_KEY).select(
        "league_id", "elevator_rank", "total_moves", *_HISTORY_COLUMNS
    )

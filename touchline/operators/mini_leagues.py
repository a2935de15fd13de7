"""All-time standings restricted to matches between selected teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    when,
)

from touchline.keys import TEAM_KEY
from touchline.operators.cleaning import explode_appearances, filter_played_matches
from touchline.operators.standings import (
    standings_sort_order,
    standings_aggregates,
    with_points,
)
from touchline.plans.staging import materialize

_COUNT_COLUMNS = ["games", "w", "l", "t", "gf", "ga"]


def mini_leagues(matches: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return one row per watchlist and team. A team that never played in its league is not ``known`` or ranked.

    Matches are pre-aggregated by team and opponent. Each member is joined to its actual opponents, which are then
    checked against the watchlist. This avoids a quadratic self-join on long watchlists.
    """
    members = watchlists.select(
        "watchlist_id", "league_id", explode(array_distinct("teams")).alias("team")
    )
    members = members.dropna(subset="team")
    opponent_totals = materialize(
        explode_appearances(
            filter_played_matches(matches).filter(col("home_team") != col("away_team"))
        )
        .groupBy(*TEAM_KEY, "opponent")
        .agg(
            count("*").alias("games"),
            *(expr.alias(name) for name, expr in standings_aggregates().items())
        )
    )
    listed_opponents = members.select(
        "watchlist_id", col("team").alias("opponent"), lit(True).alias("listed")
    )
    counts = (
        F.sum(when(col("listed"), col(name)).otherwise(0)).alias(name)
        for name in _COUNT_COLUMNS
    )
    totals = (
        members.join(opponent_totals, TEAM_KEY, "left")
        .join(listed_opponents, ["watchlist_id", "opponent"], "left")
        .groupBy("watchlist_id", *TEAM_KEY)
        .agg((count("opponent") > 0).alias("known"), *counts)
    )
    ranking = row_number().over(
        Window.partitionBy("watchlist_id").orderBy(
            desc("known"), *standings_sort_order()
        )
    )
    return (
        with_points(totals)
        .withColumn("ranking", when(col("known"), ranking))
        .drop("gd")
    )


def mini_league(matches: DataFrame, league_id: int, teams: Sequence[str]) -> DataFrame:
    """Compute the :func:`mini_leagues` standings for two or more teams, reading only their league."""
    if len(set(teams)) < 2:
        raise ValueError("a table needs at least two teams")
    watchlist_columns = {
        "watchlist_id": col("id"),
        "league_id": lit(league_id).cast("bigint"),
        "teams": lit(list(teams)),
    }
    watchlist = matches.sparkSession.range(1).withColumns(watchlist_columns)
    return mini_leagues(matches.filter(col("league_id") == league_id), watchlist).drop(
        "watchlist_id"
    )

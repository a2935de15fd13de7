"""Compute each team's current Elo rating by processing its league's results in date order.

Each update depends on earlier matches, so processing is sequential. Spark sorts the results and streams
them through a task whose only state is one rating per team. A football year with too many rows for one task is
processed as a separate period, within which divisions do not play each other and can run in parallel.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    signum,
    when,
)
from pyspark.sql.types import StructType

from touchline.functions.dates import match_day
from touchline.keys import TEAM_KEY
from touchline.operators.cleaning import filter_played_matches
from touchline.plans.components import find_connected_components
from touchline.plans.limits import max_group_rows
from touchline.plans.staging import materialize, release
from touchline.plans.windows import hot_groups
from touchline.sources.schemas import empty_table

START_RATING = 1500.0
K_FACTOR = 20
# A lead of this many points makes a team's expected score ten times its opponent's.
_ELO_SCALE = 400

_LEAGUE_PERIOD_KEY = ["league_id", "period"]
_RATINGS_SCHEMA = "league_id bigint, team string, games bigint, rating double"


def elo_ratings(matches: DataFrame, k_factor: float = K_FACTOR) -> DataFrame:
    """Return each team's ``games`` count and final ``rating``, using dated results between different teams."""
    results = (
        filter_played_matches(matches)
        .filter(col("home_team") != col("away_team"))
        .select(
            "league_id",
            match_day(col("match_date")).alias("day"),
            "match_id",
            "home_team",
            "away_team",
            ((signum(col("home_goals") - col("away_goals")) + 1) / 2).alias(
                "home_score"
            ),
        )
        .dropna(subset="day")
    )
    hot_keys = hot_groups(results, ["league_id"])
    if hot_keys is None:
        return _compute_ratings_single_pass(results, k_factor)
    ratings = _compute_ratings_single_pass(
        results.join(hot_keys, "league_id", "left_anti"), k_factor
    )
    return ratings.unionByName(
        _compute_ratings_by_period(
            results.join(hot_keys, "league_id", "left_semi"), k_factor
        )
    )


def _compute_ratings_single_pass(results: DataFrame, k_factor: float) -> DataFrame:
    initial_columns = {
        "component": lit(""),
        "home_start": lit(START_RATING),
        "away_start": lit(START_RATING),
    }
    return _compute_component_ratings(results.withColumns(initial_columns), k_factor)


def _compute_ratings_by_period(results: DataFrame, k_factor: float) -> DataFrame:
    """Process periods in order and connected components in parallel, materializing the ratings between periods."""
    results = materialize(results.withColumn("year", F.year(add_months("day", -6))))
    start_years = _get_period_start_years(results)
    if not start_years:
        return _compute_ratings_single_pass(results, k_factor)
    results = results.withColumn(
        "period",
        coalesce(*(when(col("year") >= year, year) for year in start_years[::-1])),
    )
    components = materialize(
        find_connected_components(results, _LEAGUE_PERIOD_KEY)
    ).withColumnRenamed("team", "home_team")
    staged_df = results.join(components, [*_LEAGUE_PERIOD_KEY, "home_team"])
    # Cluster by period on disk so that each iteration reads only its own period.
    staged_df = materialize(
        staged_df.repartitionByRange("period", "match_id").sortWithinPartitions(
            "period"
        )
    )

    ratings = empty_table(results.sparkSession, StructType.fromDDL(_RATINGS_SCHEMA))
    for start_year in start_years:
        df = staged_df.filter(col("period") == start_year)
        for side in ("home", "away"):
            start_ratings = ratings.drop("games").withColumnsRenamed(
                {"team": f"{side}_team", "rating": f"{side}_start"}
            )
            df = df.join(start_ratings, ["league_id", f"{side}_team"], "left").fillna(
                START_RATING, f"{side}_start"
            )
        previous_ratings = ratings
        ratings = materialize(
            ratings.withColumn("is_new", lit(False))
            .unionByName(
                _compute_component_ratings(df, k_factor).withColumn("is_new", lit(True))
            )
            .groupBy(*TEAM_KEY)
            .agg(
                F.sum("games").alias("games"),
                max_by("rating", "is_new").alias("rating"),
            )
        )
        if start_year != start_years[0]:
            release(previous_ratings)
    return ratings


def _get_period_start_years(results: DataFrame) -> list[int]:
    """Return the first year of each period, or an empty list if no year exceeds the per-task row limit.

    Each oversized year is its own period, as is each run of consecutive other years.
    Years run from July to June. Dates span at most a century, which bounds the number of rows collected.
    """
    limit = max_group_rows(results.sparkSession)
    years = sorted(
        results.groupBy("league_id", "year")
        .count()
        .groupBy("year")
        .agg(F.max("count") > limit)
        .collect()
    )
    oversized_flags = [is_large for _, is_large in years]
    start_years = [
        year
        for (year, is_large), follows_large in zip(years, [True, *oversized_flags])
        if is_large or follows_large
    ]
    return start_years if any(oversized_flags) else []


def _compute_component_ratings(results: DataFrame, k_factor: float) -> DataFrame:
    """Compute ratings per league and ``component``, initializing each team from the start rating on its first row.

    Teams are encoded as integer IDs first, so that only numeric data is sorted and streamed.
    """
    appearances = results.select(
        "league_id", explode(array("home_team", "away_team")).alias("team")
    )
    game_counts = appearances.groupBy(*TEAM_KEY).agg(count("*").alias("games"))
    teams = materialize(game_counts.withColumn("code", monotonically_increasing_id()))
    for side in ("home", "away"):
        team_ids = teams.select(
            "league_id", col("team").alias(f"{side}_team"), col("code").alias(side)
        )
        results = results.join(team_ids, ["league_id", f"{side}_team"])

    def compute_partition_ratings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ratings = {}
        for batch in batches:
            columns = (column.to_numpy().tolist() for column in batch.columns)
            for home, away, home_start, away_start, score in zip(*columns):
                home_rating = ratings.get(home, home_start)
                away_rating = ratings.get(away, away_start)
                delta = k_factor * (
                    score - 1 / (1 + 10 ** ((away_rating - home_rating) / _ELO_SCALE))
                )
                ratings[home], ratings[away] = home_rating + delta, away_rating - delta
        yield pa.record_batch(
            {
                "code": np.fromiter(ratings, np.int64),
                "rating": np.fromiter(ratings.values(), float),
            }
        )

    return (
        results.repartition("league_id", "component")
        .sortWithinPartitions("day", "match_id")
        .select("home", "away", "home_start", "away_start", "home_score")
        .mapInArrow(compute_partition_ratings, "code bigint, rating double")
        .join(teams, "code")
        .select(*TEAM_KEY, "games", "rating")
    )

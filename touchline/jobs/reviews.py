"""Publish and read reviews for each completed season and division."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from touchline.defaults import CURRENT_SEASON
from touchline.keys import TABLE_KEY
from touchline.operators import cross_tables, results, schedules, standings
from touchline.operators.cleaning import filter_played_matches
from touchline.operators.selection import filter_by_selection
from touchline.operators.title_races import title_races
from touchline.plans.concurrency import run_concurrently
from touchline.plans.staging import materialize, staging_scope
from touchline.sources.store import Store

# Sort columns for each review table, within a league and season.
_SORT_COLUMNS = {
    "reviews": ["division"],
    "final_standings": ["division", "ranking"],
    "matchday_standings": ["division", "matchday", "ranking"],
    "cross_result_cells": ["division", "home_team", "away_team"],
    "biggest_wins": ["division", "ranking"],
    "weekday_distribution": ["weekday_no"],
    "kickoff_distribution": ["hour_label"],
}


def publish_reviews(
    matches: DataFrame,
    output_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
    division: int | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Publish title races, standings, cross tables, schedules and biggest wins for the selected league tables.

    Each output is a store partitioned by season, and a run overwrites only the selected rows. The two
    schedule tables cover all divisions of a season. Returns the title races.
    """
    completed_seasons = filter_by_selection(matches, league_id, seasons).filter(
        col("season") != CURRENT_SEASON
    )
    races = materialize(
        title_races(filter_by_selection(completed_seasons, division=division))
    )
    with staging_scope():
        season_matches = materialize(filter_played_matches(completed_seasons))
        table_keys = materialize(completed_seasons.select(*TABLE_KEY).distinct())
        division_matches = filter_by_selection(season_matches, division=division)
        outputs = {
            "reviews": races,
            "final_standings": standings.league_tables(division_matches),
            "matchday_standings": standings.matchday_standings(division_matches),
            "cross_result_cells": cross_tables.cross_result_cells(division_matches),
            "biggest_wins": results.biggest_wins(
                division_matches, top_n, within=TABLE_KEY
            ),
            "weekday_distribution": schedules.weekday_distribution(season_matches),
            "kickoff_distribution": schedules.kickoff_distribution(season_matches),
        }

        def write_table(name: str, df: DataFrame) -> None:
            scope = (
                filter_by_selection(table_keys, division=division)
                if "division" in df.columns
                else table_keys.drop("division")
            )
            store = Store(matches.sparkSession, f"{output_dir}/{name}")
            store.start_empty(
                df.schema, order=["league_id", "season", *_SORT_COLUMNS[name]]
            ).replace(scope, df)

        run_concurrently(
            matches.sparkSession,
            (partial(write_table, *output) for output in outputs.items()),
        )
    return races


def read_review(
    spark: SparkSession, output_dir: str, name: str, season: str | None = None
) -> DataFrame:
    """Read and sort a review table, scanning only ``season`` if given. Final standings sort latest season first."""
    store = Store(spark, f"{output_dir}/{name}")
    df = store.read() if season is None else store.read_period(season)
    return df.orderBy(
        "league_id",
        desc("season") if name == "final_standings" else "season",
        *_SORT_COLUMNS[name],
    )

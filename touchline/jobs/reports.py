"""Publish standings, features and the full league report."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, lit

from touchline.keys import MATCHDAY_KEY
from touchline.operators import (
    cross_tables,
    divisions,
    results,
    schedules,
    standings,
    streaks,
)
from touchline.operators.cleaning import filter_played_matches, select_unkeyed_rows
from touchline.operators.features import match_features
from touchline.plans.concurrency import run_concurrently
from touchline.plans.limits import max_uncompressed_export_bytes
from touchline.plans.relational import union_all
from touchline.plans.staging import materialize, estimate_source_bytes, staging_scope
from touchline.sources.schemas import MATCHES_SCHEMA, enforce_schema
from touchline.sources.tables import export_csv, publish

_MATCH_REPORTS = {
    "matchday_standings": standings.matchday_standings,
    "cross_result_cells": cross_tables.cross_result_cells,
    "longest_unbeaten_streaks": streaks.longest_unbeaten_streaks,
    "rivalry_records": results.rivalry_records,
    "result_distribution": results.result_distribution,
    "top_goal_teams": results.top_goal_teams,
    "biggest_wins": results.biggest_wins,
    "weekday_distribution": schedules.weekday_distribution,
    "kickoff_distribution": schedules.kickoff_distribution,
}
_STANDINGS_REPORTS = {
    "elevator_teams": divisions.elevator_teams,
    "current_top_team_histories": divisions.current_top_team_histories,
}


def publish_final_standings(matches: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``final_standings`` table, sorted by league with the latest season first."""
    df = standings.final_standings(matches).orderBy(
        "league_id", desc("season"), "division", "ranking"
    )
    return publish(df, output_dir, "final_standings")


def publish_matchday_standings(matches: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``matchday_standings`` table, sorted by matchday key and ranking."""
    df = standings.matchday_standings(matches).orderBy(*MATCHDAY_KEY, "ranking")
    return publish(df, output_dir, "matchday_standings")


def export_features(matches: DataFrame, output_dir: str) -> DataFrame:
    """Publish the ``features`` table, export it to ``features_csv`` and write unkeyed rows to ``quarantine``.

    The CSV files are gzipped if the table exceeds :func:`~touchline.plans.limits.max_uncompressed_export_bytes`.
    """
    features, _ = run_concurrently(
        matches.sparkSession,
        [
            lambda: publish(match_features(matches), output_dir, "features"),
            lambda: publish(select_unkeyed_rows(matches), output_dir, "quarantine"),
        ],
    )
    is_large = estimate_source_bytes(features) > max_uncompressed_export_bytes(
        matches.sparkSession
    )
    export_csv(features, output_dir, "features_csv", gzipped=is_large)
    return features


def league_report(matches: DataFrame, output_dir: str) -> DataFrame:
    """Publish all twelve report tables, plus a ``contents`` table of row counts per report and league.

    Scores are parsed once. Every table is fully overwritten and ``contents`` is written last, so an
    interrupted job can simply be rerun.
    """
    with staging_scope():
        parsed = materialize(
            filter_played_matches(enforce_schema(matches, MATCHES_SCHEMA))
        )
        tables = {"final_standings": publish_final_standings(parsed, output_dir)}

        def publish_report(name: str) -> DataFrame:
            if name in _MATCH_REPORTS:
                return publish(_MATCH_REPORTS[name](parsed), output_dir, name)
            return publish(
                _STANDINGS_REPORTS[name](tables["final_standings"]), output_dir, name
            )

        names = [*_STANDINGS_REPORTS, *_MATCH_REPORTS]
        tables.update(
            zip(
                names,
                run_concurrently(
                    matches.sparkSession,
                    (partial(publish_report, name) for name in names),
                ),
            )
        )
        return publish(
            _count_report_rows(tables, matches.select("league_id").distinct()),
            output_dir,
            "contents",
        )


def _count_report_rows(tables: dict[str, DataFrame], leagues: DataFrame) -> DataFrame:
    report_rows = (
        table.select(lit(name).alias("report"), "league_id", lit(1).alias("n"))
        for name, table in tables.items()
    )
    zero_counts = leagues.select(
        explode(lit(list(tables))).alias("report"), "league_id", lit(0).alias("n")
    )
    return (
        union_all([*report_rows, zero_counts])
        .groupBy("report", "league_id")
        .agg(F.sum("n").alias("n_rows"))
    )

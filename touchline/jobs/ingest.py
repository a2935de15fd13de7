"""Match ingestion and export jobs: CSV exports, CSV imports and the scraper's update feed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from touchline.operators import repair
from touchline.operators import updates as feed
from touchline.operators.cleaning import select_keyed_rows, select_unkeyed_rows
from touchline.plans.concurrency import run_concurrently
from touchline.plans.staging import materialize
from touchline.sources.csv_lines import parse_csv_lines
from touchline.sources.schemas import MATCHES_SCHEMA, enforce_schema
from touchline.sources.store import Store
from touchline.sources.tables import export_csv, publish, table_path


def export_matches(matches: DataFrame, output_dir: str) -> DataFrame:
    """Export keyed rows to ``matches_csv``, write the rest to ``quarantine``, and read the export back."""
    matches = enforce_schema(matches, MATCHES_SCHEMA)
    exported, _ = run_concurrently(
        matches.sparkSession,
        [
            partial(export_csv, select_keyed_rows(matches), output_dir, "matches_csv"),
            partial(publish, select_unkeyed_rows(matches), output_dir, "quarantine"),
        ],
    )
    return exported


def import_csv_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write valid lines to the ``matches`` table and invalid lines, with their raw text, to ``quarantine``.

    ``line_id`` is used as the ``match_id``. Returns every line as written, with its ``status``.
    """
    parsed = parse_csv_lines(lines)
    is_valid = col("status") == "ok"
    valid_matches = enforce_schema(
        parsed.filter(is_valid).withColumnRenamed("line_id", "match_id"), MATCHES_SCHEMA
    )
    matches, quarantine = run_concurrently(
        lines.sparkSession,
        [
            partial(publish, valid_matches, output_dir, "matches"),
            partial(publish, parsed.filter(~is_valid), output_dir, "quarantine"),
        ],
    )
    accepted = matches.withColumnRenamed("match_id", "line_id").withColumn(
        "status", lit("ok")
    )
    return accepted.unionByName(quarantine.drop("line_text"))


def merge_updates(matches: DataFrame, updates: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the feed and write the result to the ``matches`` store. Unkeyed updates go to ``rejected_updates``.

    ``matches`` may be read from that same store, so successive runs can update a single table.
    """
    store = Store(matches.sparkSession, f"{output_dir}/matches")
    publish(select_unkeyed_rows(updates), output_dir, "rejected_updates")
    store.write(
        feed.upsert_versions(matches, materialize(feed.get_latest_versions(updates)))
    )
    return store.read()


def clean_archive(matches: DataFrame, output_dir: str) -> DataFrame:
    """Repair the match table, and return every repaired row with its ``status``.

    Retained rows are written to the match table in the ``clean`` data directory for downstream jobs. The rest go
    to ``quarantine`` unmodified, and the repairs are recorded in ``renamed_teams`` and ``relabelled_seasons``.
    """
    matches = enforce_schema(matches, MATCHES_SCHEMA)
    name_repairs = publish(
        repair.find_name_repairs(matches), output_dir, "renamed_teams"
    )
    repaired = materialize(repair.apply_repairs(matches, name_repairs))
    is_retained = col("status") == "kept"
    outputs = {
        table_path("clean", "league_matches"): repaired.filter(is_retained).select(
            *MATCHES_SCHEMA.names
        ),
        "quarantine": repaired.filter(~is_retained).select("raw.*", "status"),
        "relabelled_seasons": repair.find_season_repairs(repaired.select("raw.*")),
    }
    run_concurrently(
        matches.sparkSession,
        (partial(publish, table, output_dir, name) for name, table in outputs.items()),
    )
    return repaired.drop("raw")

"""Tables maintained from the scraper's feed. Each public function starts a query and returns it with its store."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, when

from touchline.defaults import CURRENT_SEASON
from touchline.keys import FIXTURE_KEY, MATCHDAY_KEY, TABLE_KEY
from touchline.operators import predictions, standings
from touchline.operators import updates as feed
from touchline.operators.cleaning import (
    has_full_key,
    select_keyed_rows,
    select_unkeyed_rows,
)
from touchline.sources.schemas import UPDATES_SCHEMA, empty_table
from touchline.sources.store import Store
from touchline.streaming.runner import LiveTable, start


def _aggregate_latest_versions(updates: DataFrame) -> DataFrame:
    """Track each fixture's latest version in streaming state. Updates with incomplete keys each get their own group."""
    unkeyed_id = when(~has_full_key(), col("update_id")).alias("stray_id")
    return (
        updates.dropDuplicates(["update_id"])
        .groupBy(*FIXTURE_KEY, unkeyed_id)
        .agg(feed.latest_version_agg().alias("newest"), count("*").alias("n_versions"))
        .select(
            *FIXTURE_KEY,
            "newest.update_id",
            "newest.scraped_at",
            *feed.latest_value_columns(),
            "n_versions",
        )
    )


def latest_fixtures(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Upsert the latest version of each fixture into ``fixtures``, and unkeyed updates into ``rejected``."""
    spark = updates.sparkSession
    versions = _aggregate_latest_versions(updates)
    fixture_store = Store(spark, f"{output_dir}/fixtures").start_empty(versions.schema)
    rejected_store = Store(spark, f"{output_dir}/rejected").start_empty(UPDATES_SCHEMA)

    def process_batch(batch: DataFrame) -> None:
        rejected_store.upsert(
            select_unkeyed_rows(batch).select(*UPDATES_SCHEMA.names),
            ["league_id", "season", "update_id"],
        )
        fixture_store.upsert(select_keyed_rows(batch), FIXTURE_KEY)

    return LiveTable(
        start(versions, process_batch, output_dir, interval), fixture_store
    )


def _maintain_derived_table(
    updates: DataFrame,
    name: str,
    key_cols: list[str],
    derive: Callable[[DataFrame, DataFrame], DataFrame],
    output_dir: str,
    interval: str | None,
) -> LiveTable:
    """Incrementally maintain the store ``name`` as a table derived from the latest fixture versions.

    A correction can invalidate any earlier result, so each ``key_cols`` group affected by a batch is fully
    recomputed. ``derive`` receives all fixtures in those groups, and the group keys.
    """
    spark = updates.sparkSession
    versions = feed.get_latest_versions(updates).select(
        *FIXTURE_KEY, "newest.update_id", *feed.latest_value_columns()
    )
    fixture_store = Store(spark, f"{output_dir}/fixtures").start_empty(versions.schema)
    empty_df = empty_table(spark, versions.schema)
    derived_store = Store(spark, f"{output_dir}/{name}").start_empty(
        derive(empty_df, empty_df.select(*key_cols)).schema
    )

    def process_batch(batch: DataFrame) -> None:
        fixture_store.upsert(batch, FIXTURE_KEY)
        keys_df = batch.select(*key_cols).distinct()
        derived_store.replace(
            keys_df,
            derive(
                fixture_store.read(near=batch).join(keys_df, key_cols, "left_semi"),
                keys_df,
            ),
        )
        fixture_store.remove_superseded()

    return LiveTable(
        start(versions, process_batch, output_dir, interval), derived_store
    )


def live_standings(
    updates: DataFrame,
    matches: DataFrame,
    output_dir: str,
    season: str = CURRENT_SEASON,
    interval: str | None = None,
) -> LiveTable:
    """Maintain one season's league tables in ``standings``, from ``matches`` and the streamed results."""
    spark = updates.sparkSession
    in_season = col("season") == season
    # Copy the season once, so each batch scans only the affected leagues instead of the whole archive.
    schedule_store = Store(spark, f"{output_dir}/scheduled").start_with(
        select_keyed_rows(matches).filter(in_season)
    )
    Store(spark, f"{output_dir}/standings").start_with(
        standings.league_tables(schedule_store.read())
    )

    def derive(fixtures: DataFrame, table_keys: DataFrame) -> DataFrame:
        versions = fixtures.select(
            *FIXTURE_KEY, struct(*feed.VERSIONED_COLUMNS).alias("newest")
        )
        scheduled_matches = schedule_store.read(near=table_keys).join(
            table_keys, TABLE_KEY, "left_semi"
        )
        return standings.league_tables(
            feed.upsert_versions(scheduled_matches, versions)
        )

    return _maintain_derived_table(
        updates.filter(in_season), "standings", TABLE_KEY, derive, output_dir, interval
    )


def team_form(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain each team's last five results and current unbeaten run in ``form``."""

    def derive(fixtures: DataFrame, _table_keys: DataFrame) -> DataFrame:
        return standings.current_form(fixtures)

    return _maintain_derived_table(
        updates, "form", TABLE_KEY, derive, output_dir, interval
    )


def evaluate_live_predictions(
    updates: DataFrame,
    predictions_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> LiveTable:
    """Maintain the per-matchday accuracy of ``predictions_df`` in ``accuracy`` as results arrive."""
    prediction_store = Store(updates.sparkSession, f"{output_dir}/standing_predictions")
    prediction_store.write(predictions.get_latest_predictions(predictions_df))

    def derive(fixtures: DataFrame, matchday_keys: DataFrame) -> DataFrame:
        return predictions.matchday_accuracy(
            fixtures, prediction_store.read(near=matchday_keys)
        )

    return _maintain_derived_table(
        updates, "accuracy", MATCHDAY_KEY, derive, output_dir, interval
    )


def daily_counts(
    updates: DataFrame, output_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain counts of updates and data quality issues per league and day in ``daily_counts``."""
    counts = feed.daily_feed_counts(updates.dropDuplicates(["update_id"]))
    store = Store(updates.sparkSession, f"{output_dir}/daily_counts").start_empty(
        counts.schema, period="feed_day"
    )
    return LiveTable(
        start(
            counts,
            partial(store.upsert, keys=["league_id", "feed_day"]),
            output_dir,
            interval,
        ),
        store,
    )

"""Incrementally refresh stored standings and features after late-arriving and corrected results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.keys import TABLE_KEY
from touchline.operators import updates as feed
from touchline.operators.cleaning import select_keyed_rows, with_season_start
from touchline.operators.features import build_features_for_league_years, match_features
from touchline.operators.standings import TEAM_SEASON_KEY, league_tables
from touchline.plans.concurrency import run_concurrently
from touchline.plans.staging import materialize
from touchline.sources.store import Store


def refresh_standings(
    matches: DataFrame, updates: DataFrame, store: Store
) -> DataFrame:
    """Republish the league tables affected by the feed, and return each team's old and new ranking.

    An empty store is first backfilled from ``matches``. Old rankings are computed without any of ``updates``,
    so a rerun reports the same changes.
    """
    backfill = partial(store.start_with, league_tables(matches))
    _, versions = run_concurrently(
        store.spark, [backfill, partial(materialize, feed.get_latest_versions(updates))]
    )
    affected_keys = versions.select(*TABLE_KEY).distinct()
    affected_matches = matches.join(affected_keys, TABLE_KEY, "left_semi")
    new_standings = materialize(
        league_tables(feed.upsert_versions(affected_matches, versions))
    )
    store.replace(affected_keys, new_standings)

    old_standings = league_tables(affected_matches).select(
        *TEAM_SEASON_KEY,
        col("pts").alias("old_pts"),
        col("ranking").alias("old_ranking")
    )
    return new_standings.select(*TEAM_SEASON_KEY, "gf", "gd", "pts", "ranking").join(
        old_standings, TEAM_SEASON_KEY, "left"
    )


def fill_features(matches: DataFrame, store: Store) -> Store:
    """Backfill ``store`` with the features of ``matches`` unless it already exists."""
    if store.exists():
        return store
    # Each keyed match produces one feature row, so partitioning can be planned before computing any features.
    counts = with_season_start(
        select_keyed_rows(matches).groupBy("league_id", "season").count()
    )
    return store.start_with(
        match_features(matches), period="season_start", counts=counts
    )


def refresh_features(matches: DataFrame, updates: DataFrame, store: Store) -> DataFrame:
    """Rebuild the stored features of the league-seasons that the feed can affect, and return the store's rows.

    An empty store is first backfilled from ``matches``. ``updates`` is the full feed since the ``matches``
    snapshot; updates already reflected in the store trigger no recomputation.
    """
    backfill = partial(fill_features, matches, store)
    _, versions = run_concurrently(
        store.spark, [backfill, partial(materialize, feed.get_latest_versions(updates))]
    )
    stored = store.read(near=with_season_start(versions))
    stale_keys = materialize(feed.find_stale_league_years(stored, versions))
    store.replace(
        stale_keys,
        build_features_for_league_years(
            feed.apply_versions(matches, versions), stale_keys
        ),
    )
    return store.read()

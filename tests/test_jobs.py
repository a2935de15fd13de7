"""Tests for batch job outputs and idempotency."""

from itertools import product

import pandas as pd
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import lit

from tests.support import (
    assert_same_rows,
    fixture,
    create_matches_df,
    run_sql,
    create_df,
    values,
)
from touchline.jobs import ingest, prediction_store, refresh, reports, reviews
from touchline.queries.definitions import build_sql
from touchline.sources.schemas import MATCHES_SCHEMA, UPDATES_SCHEMA, SchemaError
from touchline.sources.store import Store
from touchline.sources.tables import load, read_csv, read_table


@pytest.fixture
def given(spark, awkward_dir):
    return lambda name: load(spark, awkward_dir, name)


@pytest.fixture
def expected(awkward_dir):
    return lambda name, **tables: run_sql(build_sql(name), awkward_dir, **tables)


def test_every_match_is_exported_or_quarantined_once(spark, given, folder):
    matches_df = given("league_matches")
    ingest.export_matches(matches_df, folder)
    exported_df = ingest.export_matches(matches_df, folder)
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine"),
        matches_df.join(exported_df, "match_id", "left_anti"),
    )
    assert exported_df.count() == exported_df.distinct().count() < matches_df.count()


def test_csv_import_quarantines_raw_text_of_rejected_lines(spark, given, folder):
    lines_df = given("match_csv_lines")
    status_df = ingest.import_csv_lines(lines_df, folder).select("line_id", "status")
    rejected_df = lines_df.join(status_df.where("status <> 'ok'"), "line_id")
    assert_same_rows(
        spark.read.parquet(f"{folder}/quarantine").select(*rejected_df.columns),
        rejected_df,
    )
    imported_df = read_table(spark, f"{folder}/matches", MATCHES_SCHEMA)
    assert values(imported_df, "match_id") == values(
        status_df.where("status = 'ok'"), "line_id"
    )


def test_merge_updates_is_idempotent(spark, given, folder):
    updates_df = given("match_updates")
    merged_df = ingest.merge_updates(given("league_matches"), updates_df, folder)
    rerun_df = ingest.merge_updates(
        read_table(spark, f"{folder}/matches", MATCHES_SCHEMA), updates_df, folder
    )
    assert_same_rows(rerun_df, merged_df.withColumn("merge_action", lit("kept")))
    null_key_df = updates_df.where(
        "season || division || matchday || home_team || away_team IS NULL"
    )
    assert_same_rows(spark.read.parquet(f"{folder}/rejected_updates"), null_key_df)


def test_feature_csv_export_matches_feature_table(spark, given, folder):
    features_df = reports.export_features(given("league_matches"), folder)
    exported_df = read_csv(
        spark, f"{folder}/features_csv", features_df.schema, line_end="\n"
    )
    assert_same_rows(exported_df, features_df.replace("", None))
    assert (
        features_df.count() + spark.read.parquet(f"{folder}/quarantine").count()
        == given("league_matches").count()
    )


def test_league_report_rerun_recovers_from_partial_write(
    spark, given, expected, folder
):
    matches_df = given("league_matches")
    reports.publish_final_standings(matches_df.limit(50), folder)
    matches_df.write.parquet(f"{folder}/biggest_wins/_temporary/0")
    summary_df = reports.league_report(matches_df, folder)
    assert_same_rows(summary_df, expected("league_report"))
    for (name,) in values(summary_df.select("report").distinct()):
        assert_same_rows(spark.read.parquet(f"{folder}/{name}"), expected(name))


def test_published_standings_are_sorted(given, folder):
    reports.publish_final_standings(given("league_matches"), folder)
    reports.publish_matchday_standings(given("league_matches"), folder)
    final_pdf, matchday_pdf = (
        pd.read_parquet(f"{folder}/{name}_standings") for name in ("final", "matchday")
    )
    keys = ["league_id", "season", "division"]
    assert final_pdf.sort_values(
        [*keys, "ranking"], ascending=[True, False, True, True]
    ).index.is_monotonic_increasing
    assert matchday_pdf.sort_values(
        [*keys, "matchday", "ranking"]
    ).index.is_monotonic_increasing


def test_rerun_overwrites_only_selected_reviews(spark, folder):
    def make_archive(score: str):
        keys = product([1, 2], ["2019-2020", "2020-2021"], [1, 2])
        rows = (
            fixture(score=score, league_id=league, season=season, division=n)
            for league, season, n in keys
        )
        return create_matches_df(spark, rows)

    reviews.publish_reviews(make_archive("1:0"), folder)
    rerun_df = reviews.publish_reviews(
        make_archive("0:4"), folder, league_id=2, seasons=["2019-2020"], division=1
    )
    assert values(rerun_df, "league_id", "season", "division", "champion") == [
        (2, "2019-2020", 1, "B")
    ]
    final_standings = reviews.read_review(spark, folder, "final_standings").collect()
    assert "".join(row.team for row in final_standings) == "AB" * 6 + "BA" + "AB"
    wins_df = reviews.read_review(spark, folder, "biggest_wins", "2019-2020")
    assert [row.goal_diff for row in wins_df.collect()] == [1, 1, 4, 1] and len(
        wins_df.inputFiles()
    ) == 1


def test_clean_archive_is_idempotent(spark, given, folder):
    matches_df = given("league_matches")
    status_df = ingest.clean_archive(matches_df, f"{folder}/once").select(
        "match_id", "status"
    )
    rejected_df = matches_df.join(status_df.where("status <> 'kept'"), "match_id")
    assert_same_rows(spark.read.parquet(f"{folder}/once/quarantine"), rejected_df)
    clean_df = load(spark, f"{folder}/once/clean", "league_matches")
    assert_same_rows(
        ingest.clean_archive(clean_df, f"{folder}/twice"),
        clean_df.withColumn("status", lit("kept")),
    )


def test_refreshed_standings_match_full_rebuild(spark, given, expected, folder):
    store = Store(spark, folder)
    for _ in range(2):
        changes_df = refresh.refresh_standings(
            given("league_matches"), given("match_updates"), store
        )
        assert_same_rows(changes_df, expected("refresh_standings"))
        assert_same_rows(
            store.read(), expected("updated_league_tables").select(store.read().columns)
        )


def test_refreshed_features_match_full_rebuild(spark, given, expected, folder):
    merged = expected("merge_match_updates")
    updated_matches = merged.filter(pc.is_valid(merged["match_id"])).drop_columns(
        "merge_action"
    )
    args = given("league_matches"), given("match_updates"), Store(spark, folder)
    refreshed_df = refresh.refresh_features(*args)
    assert_same_rows(
        refreshed_df, expected("match_features", league_matches=updated_matches)
    )
    assert sorted(refresh.refresh_features(*args).inputFiles()) == sorted(
        refreshed_df.inputFiles()
    )


def test_score_correction_rebuilds_six_seasons_and_can_be_reverted(spark, folder):
    matches_df = create_matches_df(
        spark,
        (fixture(season=f"{year}-{year + 1}") for year in (2009, 2010, 2015, 2016)),
    )
    updates = [
        fixture(score=score, season="2010-2011", update_id=n)
        for n, score in enumerate(["0:1", "1:0"])
    ]
    original_df, corrected_df, reverted_df = (
        refresh.refresh_features(
            matches_df,
            create_df(spark, UPDATES_SCHEMA, updates[:n]),
            Store(spark, folder),
        )
        for n in range(3)
    )
    rewritten_df = spark.read.parquet(
        *set(corrected_df.inputFiles()) - set(original_df.inputFiles())
    )
    assert values(rewritten_df, "season_start", "hist_away_win_ratio") == [
        (2010, 0.0),
        (2015, 1.0),
    ]
    assert_same_rows(reverted_df, original_df)


def test_upsert_batch_is_idempotent(spark, given, expected, folder):
    store = Store(spark, f"{folder}/store").start_with(
        given("stored_predictions").drop("prediction_id")
    )
    scored_df = given("scored_fixtures")
    with pytest.raises(SchemaError, match="confidence"):
        prediction_store.upsert_batch(scored_df.drop("confidence"), store, folder)
    prediction_store.upsert_batch(scored_df, store, folder)
    assert_same_rows(
        prediction_store.upsert_batch(scored_df, store, folder),
        expected("upsert_predictions"),
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/rejected"),
        scored_df.where("home_team || away_team IS NULL"),
    )


def test_upsert_batch_migrates_legacy_store_schema(spark, given, folder):
    legacy_df = given("legacy_predictions").withColumn("season", lit("1999-2000"))
    store = Store(spark, f"{folder}/store").start_with(legacy_df)
    stored_df = prediction_store.upsert_batch(given("scored_fixtures"), store, folder)
    assert_same_rows(
        stored_df.where("confidence IS NULL").drop("confidence"), legacy_df
    )
    assert stored_df.count() > legacy_df.count()

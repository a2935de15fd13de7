"""Tests for schema validation, CSV round trips and the store."""

from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, fixture, create_matches_df, values
from touchline.keys import FIXTURE_KEY
from touchline.sources import manifests, tables
from touchline.sources.schemas import (
    MATCHES_SCHEMA,
    PREDICTIONS_SCHEMA,
    SINGLE_LEAGUE_SCHEMA,
    SchemaError,
)
from touchline.sources.store import Store


@pytest.fixture
def two_seasons(spark):
    return create_matches_df(
        spark, [fixture(), fixture(), fixture(season="2019-2020"), fixture(home=None)]
    )


@pytest.fixture
def store(spark, folder, two_seasons) -> Store:
    return Store(spark, folder).start_with(two_seasons)


def test_schema_is_revalidated_when_table_changes(spark, folder, two_seasons):
    def write_and_read(df):
        tables.publish(df, folder, "matches")
        return tables.read_table(spark, f"{folder}/matches", MATCHES_SCHEMA)

    widened_df = two_seasons.withColumns(
        {"division": col("division").cast("bigint"), "extra": lit(1)}
    )
    assert_same_rows(write_and_read(widened_df), two_seasons)
    with pytest.raises(SchemaError, match="missing columns: score"):
        write_and_read(two_seasons.drop("score"))
    with pytest.raises(SchemaError, match="matchday is string"):
        write_and_read(two_seasons.withColumn("matchday", lit("first")))


def test_csv_export_round_trips_special_characters(spark, folder):
    # Synthetic strings: every sequence of up to three characters, covering those CSV treats specially.
    characters = [
        "a",
        " ",
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "﻿",
        "\U0001f600",
    ]
    texts = [
        "".join(sequence)
        for length in (1, 2, 3)
        for sequence in product(characters, repeat=length)
    ]
    df = create_matches_df(
        spark,
        (
            fixture(home=text, score=text)
            for text in [*texts, "null", "NaN", "x" * 100_000, None]
        ),
    )
    assert_same_rows(tables.export_csv(df, folder, "export"), df)


def test_single_league_csv_converts_to_match_table(spark, tmp_path):
    lines = [
        ",".join(SINGLE_LEAGUE_SCHEMA.names),
        '2020-2021,1,2,9/12/20,,"Bree, Old",Alton,',
        "2020-2021,1,1,,,A,B,2:0",
    ]
    (tmp_path / "league.csv").write_bytes("\r\n".join(lines).encode())
    matches_df = tables.as_match_table(
        tables.read_csv(spark, str(tmp_path), SINGLE_LEAGUE_SCHEMA), league_id=5
    )
    assert values(matches_df) == [
        (0, 5, "2020-2021", 1, 2, "9/12/20", None, "Bree, Old", "Alton", None),
        (1, 5, "2020-2021", 1, 1, None, None, "A", "B", "2:0"),
    ]


def test_upsert_replaces_all_rows_for_key_and_rewrites_only_affected_partition(
    spark, store, two_seasons
):
    snapshot_df = store.read()
    store.upsert(
        create_matches_df(spark, [fixture(score="5:5", match_id=9)]), FIXTURE_KEY
    )
    assert values(store.read(), "match_id", "score") == [
        (3, "1:0"),
        (4, "1:0"),
        (9, "5:5"),
    ]
    unchanged_files = store.read(
        near=two_seasons.filter("season = '2019-2020'")
    ).inputFiles()
    assert (
        set(snapshot_df.inputFiles()) & set(store.read().inputFiles())
        == set(unchanged_files)
        != set()
    )
    assert_same_rows(snapshot_df, two_seasons)


def test_replace_can_empty_partition(store, two_seasons):
    store.replace(
        two_seasons.filter("match_id = 3").select("league_id", "season"),
        two_seasons.limit(0),
    )
    assert values(store.read(), "match_id") == [(1,), (2,), (4,)]


def test_read_prunes_unrelated_league_buckets(spark, folder):
    df = create_matches_df(spark, (fixture(league_id=league) for league in range(20)))
    store = Store(spark, folder)
    store.write(df, league_buckets=4)
    scanned_leagues = values(store.read(near=df.filter("league_id = 7")), "league_id")
    assert (7,) in scanned_leagues and len(scanned_leagues) < 20


def make_multi_league_df(spark, start: int, end: int):
    return spark.range(start, end).selectExpr(
        "id", "id % 300 league_id", "string(2005 + id % 17 div 16 * 16) season"
    )


def count_rows_rewritten_by_upsert(store: Store) -> int:
    original_files = set(store.read().inputFiles())
    store.upsert(make_multi_league_df(store.spark, 7, 8), ["league_id", "season", "id"])
    return store.spark.read.parquet(
        *set(store.read().inputFiles()) - original_files
    ).count()


def test_single_row_upsert_rewrites_small_fraction_of_store(spark, folder):
    store = Store(spark, folder).start_with(make_multi_league_df(spark, 0, 200_000))
    assert count_rows_rewritten_by_upsert(store) < 0.06 * 200_000
    scanned_df = spark.read.parquet(*store.read_period("2021").inputFiles())
    assert values(scanned_df.select("season").distinct()) == [("2021",)]


def test_bucket_count_grows_with_season_size(spark, folder):
    store = Store(spark, folder).start_with(make_multi_league_df(spark, 0, 300))
    store.append(make_multi_league_df(spark, 300, 60_000))
    assert count_rows_rewritten_by_upsert(store) < 0.12 * 60_000
    assert_same_rows(store.read(), make_multi_league_df(spark, 0, 60_000))


def test_retention_removes_only_superseded_folders_created_by_same_writer(
    spark, store, folder
):
    second_writer = Store(spark, folder)
    for match_id in (8, 9):
        second_writer.upsert(
            create_matches_df(spark, [fixture(match_id=match_id)]), FIXTURE_KEY
        )
    superseded_dirs, (removed_dir,) = (
        second_writer.superseded_folders(),
        second_writer.remove_superseded(),
    )
    assert len(superseded_dirs) == 2 and not Path(removed_dir).exists()
    assert second_writer.superseded_folders() == [
        path for path in superseded_dirs if path != removed_dir
    ]
    assert values(second_writer.read(), "match_id") == [(3,), (4,), (9,)]


def test_interrupt_before_commit_preserves_existing_data(
    spark, store, two_seasons, monkeypatch
):
    def raise_interrupt(*args, **kwargs):
        raise KeyboardInterrupt

    updates_df = create_matches_df(spark, [fixture(match_id=9)])
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(manifests, "commit", raise_interrupt)
        store.upsert(updates_df, FIXTURE_KEY)
    assert_same_rows(store.read(), two_seasons)
    (orphaned_dir,) = store.superseded_folders()
    assert not any(orphaned_dir in file for file in store.read().inputFiles())
    store.upsert(updates_df, FIXTURE_KEY)
    assert values(store.read(), "match_id") == [(3,), (4,), (9,)]


def test_commit_based_on_stale_manifest_fails(spark, folder):
    for version in range(1, 12):
        base_manifest = manifests.read_latest_manifest(spark, folder)
        manifests.commit(spark, folder, {"number": version}, after=base_manifest)
        assert manifests.read_latest_manifest(spark, folder) == {
            "number": version,
            "version": version,
        }
    with pytest.raises(FileExistsError):
        manifests.commit(spark, folder, {}, after=base_manifest)


def test_add_missing_columns_is_metadata_only_and_idempotent(store, folder):
    files = sorted(Path(folder).rglob("*.parquet"))
    assert store.add_missing_columns(PREDICTIONS_SCHEMA) == ["pred", "confidence"]
    assert store.add_missing_columns(PREDICTIONS_SCHEMA) == []
    assert values(store.read(), "confidence") == [(None,)] * 4
    assert sorted(Path(folder).rglob("*.parquet")) == files

"""Tests for the write and shuffle cost of populating and querying the feature store, using synthetic data."""

from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, create_df, values
from tests.test_feature_arrays import dirty_matches
from tests.test_plans import extract_operators, get_query_plan
from tests.test_task_sizes import make_leagues
from touchline.jobs.refresh import fill_features
from touchline.operators.features import match_features
from touchline.operators.selection import filter_requested_fixtures
from touchline.plans.limits import MAX_GROUP_ROWS_KEY
from touchline.plans.staging import materialize
from touchline.sources.store import Store


def test_populating_store_writes_features_once(spark, folder, monkeypatch):
    session = spark.newSession()
    written_columns = []
    original_write = DataFrameWriter.parquet
    session.conf.set(MAX_GROUP_ROWS_KEY, 800)

    def record_write(writer, path):
        written_columns.extend(writer._df.columns)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    store = fill_features(dirty_matches(session), Store(session, folder))
    assert written_columns.count("home_ranking") == 1
    assert_same_rows(store.read(), match_features(dirty_matches(spark)))


def test_many_requests_with_few_distinct_keys_do_not_shuffle_fixtures(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    key_exprs = [
        "id % 3 league_id",
        "'2020-2021' season",
        "1 division",
        "int(id % 7) matchday",
    ]
    fixtures_df = materialize(
        session.range(100_000).selectExpr("id match_id", *key_exprs)
    )
    requested_df = filter_requested_fixtures(
        fixtures_df,
        fixtures_df.filter("matchday = 2").withColumnRenamed("match_id", "request_id"),
    )
    assert "Exchange" not in extract_operators(get_query_plan(requested_df, capsys))
    assert_same_rows(requested_df, fixtures_df.filter("matchday = 2"))

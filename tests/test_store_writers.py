"""Tests that large store writes scale out to more writer tasks, using synthetic data."""

import pytest
from pyspark.sql.functions import input_file_name

from tests.support import assert_same_rows, values
from touchline.sources.store import Store


def test_splits_large_partition_and_writes_small_partition_as_one_file(cramped, folder):
    df = cramped.range(1220).selectExpr(
        "1L league_id", "if(id % 61 = 0, '2019-2020', '2020-2021') season"
    )
    stored = Store(cramped, f"{folder}/store").start_with(df).read()
    assert_same_rows(stored, df)
    files = values(
        stored.withColumn("file", input_file_name()).groupBy("season", "file").count(),
        "season",
        "count",
    )
    assert files[0] == ("2019-2020", 20)
    assert max(n_rows for _, n_rows in files) < 1200 * 0.6


def test_splits_large_partition_with_precomputed_counts(cramped, folder):
    df = cramped.range(1200).selectExpr("id", "1L league_id", "'2020-2021' season")
    stored = (
        Store(cramped, folder)
        .start_with(df, counts=df.groupBy("league_id", "season").count())
        .read()
    )
    assert_same_rows(stored, df)
    assert max(
        values(
            stored.withColumn("file", input_file_name()).groupBy("file").count(),
            "count",
        )
    ) < (1200 * 0.6,)


def test_rejects_counts_missing_a_season_and_leaves_store_unchanged(spark, folder):
    df = spark.range(10).selectExpr(
        "id", "1L league_id", "if(id < 5, '2019-2020', '2020-2021') season"
    )
    store = Store(spark, folder).start_with(df.filter("id = 0"))
    with pytest.raises(ValueError, match="counted"):
        store.write(
            df, counts=df.filter("id < 5").groupBy("league_id", "season").count()
        )
    assert_same_rows(store.read(), df.filter("id = 0"))

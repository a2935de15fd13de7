"""Tests that compressed repartitioning is lossless and reduces shuffle size, using synthetic data."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.support import assert_same_rows
from touchline.plans.parcels import repartition_compressed


def get_shuffle_bytes(df) -> int:
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply("shuffleBytesWritten").value()


@pytest.mark.parametrize("n_rows", [0, 500])
def test_rows_reach_target_partition_unchanged(spark, n_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    exprs = [
        "repeat('é', id % 3)",
        "date_from_unix_date(id)",
        "timestamp_seconds(id)",
        "array(id, NULL)",
        "id / 7",
    ]
    exprs += [
        "timestamp_ntz'2011-12-30 12:00:00'",
        "struct(id > 9 AS late)",
        "double('nan')",
    ]
    columns = (
        f"if(id % 11 = {i}, NULL, {expr}) AS c{i}" for i, expr in enumerate(exprs)
    )
    input_df = (
        session.range(n_rows, numPartitions=2)
        .selectExpr("int(id / 2) id")
        .selectExpr("id", *columns)
    )
    repartitioned_df = repartition_compressed(input_df, col("id") % 5, 6)
    assert repartitioned_df.dtypes == input_df.dtypes
    assert_same_rows(
        *(
            df.selectExpr("to_json(struct(*)) row")
            for df in (repartitioned_df, input_df)
        )
    )
    assert repartitioned_df.filter(spark_partition_id() != col("id") % 5).isEmpty()


def test_compression_more_than_halves_shuffle_size_for_wide_rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(20_000, numPartitions=2).selectExpr(
        "id", *(f"hash(id, {n}) % 9 / 5 c{n}" for n in range(20))
    )
    partition_id = (col("id") % 2).cast("int")
    assert 2 * get_shuffle_bytes(
        repartition_compressed(df, partition_id, 2)
    ) < get_shuffle_bytes(df.repartitionById(2, partition_id))


def test_strings_and_doubles_round_trip_at_low_and_high_cardinality(spark):
    special_doubles = (
        "double(elt(int(id % 5) + 1, '0.0', '-0.0', 'nan', '-inf', NULL)) rare"
    )
    columns = [
        "string(id) text",
        "id / 7 fraction",
        "string(id % 256) few",
        "string(NULL) absent",
        special_doubles,
    ]
    input_df = spark.range(70_000, numPartitions=1).selectExpr("id", *columns)
    repartitioned_df = repartition_compressed(input_df, col("id") < 300, 2)
    assert_same_rows(
        *(
            df.selectExpr("to_json(struct(*)) row")
            for df in (repartitioned_df, input_df)
        )
    )


def test_low_cardinality_columns_use_under_one_byte_per_value_in_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    name_exprs = (f"repeat('ab', pmod(hash(id, {n}), 16)) name{n}" for n in range(5))
    ratio_exprs = (f"pmod(hash({n}, id), 16) / 7 ratio{n}" for n in range(5))
    df = session.range(20_000, numPartitions=1).selectExpr(
        "id div 400 task", *name_exprs, *ratio_exprs
    )
    assert get_shuffle_bytes(repartition_compressed(df, col("task"), 50)) < 20_000 * 10

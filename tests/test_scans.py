"""Tests that scans of large tables use more partitions rather than larger ones."""

from tests.support import assert_same_rows
from tests.test_plans import extract_operators, get_query_plan
from tests.test_task_sizes import max_partition_rows
from touchline.plans.staging import materialize
from touchline.sources.tables import publish, read_table


def test_scan_bounds_partition_size_without_changing_session_config(
    spark, folder, capsys
):
    session = spark.newSession()
    session.conf.set("spark.touchline.scanBytes", 4000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    original_conf = session.conf.getAll
    input_df = session.range(64_000, numPartitions=64)
    published_df = publish(input_df, folder, "numbers")
    for df in (
        published_df,
        read_table(session, f"{folder}/numbers", input_df.schema),
        materialize(input_df),
    ):
        assert max_partition_rows(df) <= 2000
        assert_same_rows(df, input_df)
        assert df.sparkSession is session
        plan = get_query_plan(df.filter("id = 7"), capsys)
        assert extract_operators(plan).count("Scan") == 1 and "EqualTo(id,7)" in plan
    assert session.conf.getAll == original_conf

"""Helpers for building test DataFrames and comparing results."""

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.schemas import MATCHES_SCHEMA, TABLE_SCHEMAS
from touchline.sources.tables import table_path


def get_data_dir(scale: str) -> str:
    """Return the directory of the supplied tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(
                name,
                overrides.get(
                    name, connection.read_parquet(table_path(data_dir, name))
                ),
            )
        return connection.sql(sql).to_arrow_table()


def run_concurrently(tasks: Mapping[Hashable, Callable]) -> dict[Hashable, Future]:
    """Run slow, independent tasks in a thread pool so that each test only needs to check its result."""
    with ThreadPoolExecutor(6) as pool:
        return {key: pool.submit(task) for key, task in tasks.items()}


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output during every third job.

    Fails unless at least one stage was retried.
    """
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    status_tracker = spark.sparkContext.statusTracker()
    affected_jobs, stop_event = set(), Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.03):
            if (
                target_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % 3 == 0
                }
                - affected_jobs
            ):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.update(target_jobs)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    stages = (
        status_tracker.getStageInfo(stage)
        for job in affected_jobs
        for stage in status_tracker.getJobInfo(job).stageIds
    )
    assert any(stage and stage.currentAttemptId > 0 for stage in stages)


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict]
) -> DataFrame:
    """Create a small DataFrame from dicts, filling missing fields with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def fixture(
    home: str | None = "A",
    away: str | None = "B",
    score: str | None = "1:0",
    **overrides,
) -> dict:
    """Build a synthetic match row, defaulting to the first matchday of league 1."""
    defaults = {
        "league_id": 1,
        "season": "2020-2021",
        "division": 1,
        "matchday": 1,
        "match_date": "9/12/20",
    }
    return {
        **defaults,
        "home_team": home,
        "away_team": away,
        "score": score,
        **overrides,
    }


def create_matches_df(spark: SparkSession, fixtures: Iterable[dict]) -> DataFrame:
    """Create a matches DataFrame with sequential match IDs starting at 1."""
    return create_df(
        spark,
        MATCHES_SCHEMA,
        ({"match_id": match_id, **row} for match_id, row in enumerate(fixtures, 1)),
    )


def values(df: DataFrame, *columns: str, by: str | None = None) -> list[tuple]:
    """Collect the selected columns as tuples, sorted by ``by`` if given and otherwise by those columns."""
    columns = columns or df.columns
    return [
        tuple(row) for row in df.orderBy(by or list(columns)).select(*columns).collect()
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [value for value in row if not isinstance(value, float)]
        return repr(non_floats), [
            (math.isnan(value), round(value, 6))
            for value in row
            if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(actual.schema, expected.schema):
        assert getattr(left.type, "value_type", left.type) == getattr(
            right.type, "value_type", right.type
        ), left.name
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert left == right or all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"

"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from touchline.llm import resources


@pytest.fixture(scope="package")
def spark(spark) -> SparkSession:
    """Return an isolated session with a small Arrow batch size, so small tables span multiple batches."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    return session


@pytest.fixture(scope="package")
def scattered(spark) -> SparkSession:
    """Return a session with AQE partition coalescing disabled, so even small tables span many partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 7)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def plans_behind(monkeypatch):
    """Provide a function that returns the physical plans of a result and of all tables staged during the test."""
    staged_dfs = []
    materialize = resources.materialize

    def materialize_spy(df: DataFrame, **options) -> DataFrame:
        staged_dfs.append(df)
        return materialize(df, **options)

    monkeypatch.setattr(resources, "materialize", materialize_spy)
    return lambda result: "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*staged_dfs, result]
    )

"""Shared Spark session and data directory fixtures."""

import os

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import get_data_dir
from touchline.plans.limits import MAX_GROUP_ROWS_KEY
from touchline.session import build_local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    # Tests run many short jobs, which finish before the optimizing JIT compiler would pay off.
    return build_local_session(
        min(8, os.cpu_count()), jvm_options="-XX:TieredStopAtLevel=1"
    )


@pytest.fixture(scope="session")
def cramped(spark) -> SparkSession:
    """Return a session with a very low per-task group size limit and an unusual time zone."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_KEY, 60)
    session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    return session


@pytest.fixture(scope="session")
def supplied_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)

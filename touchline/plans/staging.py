"""Stage intermediate tables on shared storage so they survive executor loss."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import filesystem
from touchline.plans.limits import max_scan_bytes

_staging_scope: ContextVar[ExitStack] = ContextVar("staging_scope")
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_staging_dir(spark: SparkSession) -> str:
    """Return this application's staging directory under ``spark.checkpoint.dir``.

    A checkpoint directory is optional only in local mode, which falls back to the system temp directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.gettempdir()
    return f"{root.rstrip('/')}/touchline-{sc.applicationId}"


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the staging directory."""
    return f"{get_staging_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the on-disk size of the source tables of ``rows`` from plan statistics, without running a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def scan_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, keeping the input partition size bounded as the table grows.

    Narrow rows take roughly 20x their on-disk size in a sort or shuffle buffer, so Spark's default split size would
    cause spills. File splits follow the config of the session that reads them, so a large table is read through a
    copy of the caller's session, leaving the caller's config unchanged.
    """
    rows = spark.read.schema(schema).parquet(path)
    n_partitions = math.ceil(estimate_source_bytes(rows) / max_scan_bytes(spark))
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return rows
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.minPartitionNum", n_partitions)
    # A union inherits its left side's session, here the caller's. The optimizer then prunes that empty side.
    return rows.limit(0).union(scan_session.read.schema(schema).parquet(path))


def materialize(
    rows: DataFrame,
    session: SparkSession | None = None,
    short_rows: bool = True,
    **parquet_options,
) -> DataFrame:
    """Write ``rows`` to a staging table and read it back. It is deleted when the staging scope or application ends.

    Besides truncating lineage, this gives the planner the table's actual size, so it is broadcast
    exactly when it is small. The result is bound to ``session``, which defaults to that of ``rows``.
    If ``short_rows`` is true (narrow rows rather than whole documents), it is read with :func:`scan_parquet`.
    """
    spark = session or rows.sparkSession
    path = new_staging_path(spark, "stage")
    rows.write.options(**parquet_options).parquet(path)
    fs, hadoop_path = filesystem.get_fs_and_path(spark, path)
    scope = _staging_scope.get(None)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    table = (
        scan_parquet(spark, path, rows.schema)
        if short_rows
        else spark.read.schema(rows.schema).parquet(path)
    )
    _folders[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete staging tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        fs, hadoop_path = filesystem.get_fs_and_path(
            table.sparkSession, _folders.pop(table)
        )
        fs.delete(hadoop_path, True)


@contextmanager
def staging_scope() -> Iterator[None]:
    """On exit, delete the staging tables that :func:`materialize` created inside the block."""
    with ExitStack() as scope:
        scope.callback(_staging_scope.reset, _staging_scope.set(scope))
        yield


def materialize_in_memory(summary: DataFrame) -> DataFrame:
    """Collect a result to the driver so that reading it runs no job. Its size must not depend on the data."""
    return summary.sparkSession.createDataFrame(summary.toArrow(), summary.schema)

"""Size limits read from the session config. Exceeding a limit selects a distributed plan; no data is dropped."""

import math

from pyspark.sql import SparkSession

MAX_GROUP_ROWS_KEY = "spark.touchline.maxGroupRows"
TASK_ROWS_KEY = "spark.touchline.taskRows"
SCAN_BYTES_KEY = "spark.touchline.scanBytes"
UNCOMPRESSED_EXPORT_BYTES_KEY = "spark.touchline.plainExportBytes"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group to process in a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "500000"))


def target_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task when sorting small groups together."""
    return int(spark.conf.get(TASK_ROWS_KEY, "100000"))


def max_scan_bytes(spark: SparkSession) -> int:
    """Return the approximate maximum number of Parquet bytes to read per task."""
    return int(spark.conf.get(SCAN_BYTES_KEY, "8000000"))


def max_uncompressed_export_bytes(spark: SparkSession) -> int:
    """Return the maximum Parquet size, in bytes, to export as uncompressed CSV (roughly 7x as large)."""
    return int(spark.conf.get(UNCOMPRESSED_EXPORT_BYTES_KEY, "64000000"))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the number of tasks needed to use every core and sort ``n_rows`` in memory.

    Spark sizes tasks by compressed bytes, but chained window functions need roughly 50x that much memory.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / target_rows_per_task(spark)),
    )

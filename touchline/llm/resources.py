"""Limit the disk and memory usage of corpus-scale jobs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.staging import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": 32 * 2**20}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage so it survives executor loss, and clean up its shuffle files.

    Operators stage an aggregate before joining it back. Spark then knows its size and broadcasts it only if it is
    small; otherwise both sides are plain shuffles, and adaptive query execution splits skewed keys across tasks.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, short_rows=False, **_PARQUET_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB unless already configured, as Python workers' arrays are many times the text size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 4 * 2**20)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))

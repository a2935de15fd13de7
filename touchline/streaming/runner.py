"""Read tables as streams and start checkpointed streaming queries."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from touchline import filesystem
from touchline.plans.staging import is_local, materialize, staging_scope
from touchline.sources.store import Store

# State is unbounded without a watermark, so keep it in RocksDB rather than on the JVM heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and the store it maintains."""

    query: StreamingQuery
    store: Store

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate and return the store's rows."""
        self.query.awaitTermination()
        return self.store.read()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet directory or single Parquet file at ``path`` as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    # By default, Spark skips files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or changed rows to ``process_batch``, checkpointing under ``output_dir``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely; otherwise it stops once caught up.
    """
    spark = stream.sparkSession

    def handle_batch(batch: DataFrame, _batch_id: int) -> None:
        # Materialize the batch so it passes through the state store only once. Read it back in the caller's
        # session, because adaptive query execution is disabled in a stateful query's own session.
        with staging_scope():
            process_batch(materialize(batch, spark))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
    )
    with _use_state_store_defaults(spark):
        return writer.start()


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, so that a query can copy them at startup."""
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        # State partitions are never coalesced, and each has a fixed cost per batch.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _settings_lock, ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield

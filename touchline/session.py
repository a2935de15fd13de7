"""SparkSession builders for the CLI and local development."""

import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
)
if sys.platform == "linux":
    # Without its native library, Hadoop spawns a process for every local file that it writes.
    _LOCAL_JVM_OPTIONS += " -Djdk.lang.Process.launchMechanism=vfork"


def build_session(
    master: str | None = None, spark_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. With no arguments, configuration is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("touchline").config(
        map=dict(spark_conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int, memory: str = "8g", jvm_options: str = ""
) -> SparkSession:
    """Build a local-mode session with minimal logging, tuned for megabyte-scale tables."""
    spark = build_session(
        f"local[{cores}]",
        {
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": f"{_LOCAL_JVM_OPTIONS} {jvm_options}",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Recording the Python call site of every column expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark

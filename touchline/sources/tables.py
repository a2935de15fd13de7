"""Read and publish whole tables as Parquet or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from touchline import filesystem
from touchline.plans.staging import materialize, scan_parquet
from touchline.sources import schemas
from touchline.sources.store import Store

# RFC 4180 quoting with no trimming, so that spaces, quotes and line breaks survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is not splittable and is read by a single task, so keep exported files small.
_CSV_ROWS_PER_FILE = 1_000_000
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_footer_schema_cache: dict[tuple[str, int], StructType] = {}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table or store at ``path`` and enforce ``schema``."""
    store = Store(spark, path)
    return schemas.enforce_schema(
        store.read() if store.exists() else _read_parquet(spark, path), schema
    )


def _read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with its inferred schema. Inference runs a Spark job, so it is cached until the files change."""
    mtime = filesystem.get_modification_time(spark, path)
    if not mtime or (path, mtime) not in _footer_schema_cache:
        _footer_schema_cache[path, mtime] = spark.read.parquet(path).schema
    return scan_parquet(spark, path, _footer_schema_cache[path, mtime])


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table declared in :data:`touchline.sources.schemas.TABLE_SCHEMAS` from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def load_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match table from ``data_dir``."""
    return load(spark, data_dir, "league_matches")


def publish(
    rows: DataFrame, output_dir: str, name: str, replacing: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table ``name`` and return a DataFrame that reads it back.

    If ``replacing`` is given, partition by that column and overwrite only the partitions present in ``rows``.
    """
    path = f"{output_dir}/{name}"
    writer = rows.write.mode("overwrite")
    if replacing:
        writer = writer.partitionBy(replacing).option(
            "partitionOverwriteMode", "dynamic"
        )
    writer.parquet(path)
    return scan_parquet(rows.sparkSession, path, rows.schema).select(*rows.columns)


def export_csv(
    rows: DataFrame, output_dir: str, name: str, gzipped: bool = False
) -> DataFrame:
    """Overwrite the CSV export ``name`` and return a DataFrame that reads it back.

    All values round-trip except empty strings, which CSV cannot distinguish from null. Arrays are joined with commas.
    """
    path = f"{output_dir}/{name}"
    array_cols = [column for column, dtype in rows.dtypes if dtype.startswith("array")]
    rows = rows.withColumns(
        {
            column: array_join(col(column).cast("array<string>"), ",")
            for column in array_cols
        }
    )
    writer = rows.write.mode("overwrite").options(
        **(_FAST_GZIP_OPTIONS if gzipped else {})
    )
    writer.options(
        **_CSV_OPTIONS, lineSep="\n", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema, line_end="\n")


def export_partitioned_csv(
    rows: DataFrame, output_dir: str, name: str, partition_cols: Sequence[str]
) -> None:
    """Export CSV partitioned by ``partition_cols``, overwriting only the partitions present in ``rows``."""
    options = {
        "lineSep": "\n",
        "maxRecordsPerFile": _CSV_ROWS_PER_FILE,
        "partitionOverwriteMode": "dynamic",
    }
    writer = (
        rows.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
    )
    writer.options(**_CSV_OPTIONS, **options).csv(f"{output_dir}/{name}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, line_end: str | None = None
) -> DataFrame:
    """Read CSV files whose header and values must match ``schema``. Line endings are detected unless specified."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema, lineSep=line_end)


def as_match_table(
    league_df: DataFrame, league_id: int, first_match_id: int = 0
) -> DataFrame:
    """Convert one league's eight-column table, from CSV, JDBC or any other source, to the match schema.

    ``match_id`` is assigned in read order. The result is materialized to keep the IDs stable.
    """
    rows = schemas.enforce_schema(
        league_df, schemas.SINGLE_LEAGUE_SCHEMA
    ).withColumnsRenamed(schemas.SINGLE_LEAGUE_RENAMES)
    id_cols = {
        "match_id": monotonically_increasing_id() + first_match_id,
        "league_id": lit(league_id),
    }
    return materialize(
        schemas.enforce_schema(rows.withColumns(id_cols), schemas.MATCHES_SCHEMA)
    )

"""A Parquet table of league-season rows that supports incremental updates.

Plain Parquet has no ``MERGE``, and overwriting a partition can lose its rows if the job fails
mid-write. A store is partitioned by season and league bucket. An update rewrites only the affected
partitions (copy-on-write) and then commits them atomically with a single manifest.
"""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dayofyear,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from touchline import filesystem
from touchline.functions.seasons import season_start
from touchline.plans.limits import max_group_rows, estimate_task_count
from touchline.plans.parcels import repartition_compressed
from touchline.plans.relational import join_null_safe
from touchline.plans.staging import materialize, staging_scope
from touchline.sources import manifests
from touchline.sources.schemas import enforce_schema, empty_table

_STORE_FORMAT = "touchline.store"

# A period of n rows gets sqrt(n / 256) league buckets, so the file count and the rows rewritten per change both
# grow with sqrt(n): 8 buckets for 16,000 rows, 2,000 for a billion.
_BUCKET_SCALE = 256
_MAX_BUCKETS = 100_000
# Periods outside these years share one period ID, so invalid labels cannot inflate the partition count.
_FIRST_YEAR, _LAST_YEAR = 1850, 2100


@dataclass(frozen=True)
class Store:
    """A manifest-backed Parquet table at ``path`` that supports one writer at a time.

    Rows are partitioned by a period column chosen when the store is created (a season label, a start year or a
    date), and bucketed by ``league_id`` within each period. A period's bucket count increases as it grows.
    """

    spark: SparkSession
    path: str
    _written: set[str] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether a store exists at this path."""
        manifest = manifests.read_latest_manifest(self.spark, self.path)
        return manifest is not None and manifest["kind"] == _STORE_FORMAT

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, which remains readable after later updates.

        If ``near`` is given, scan only the partitions that contain its leagues and periods.
        """
        manifest = self._manifest()
        return self._scan(
            manifest,
            manifest["parts"] if near is None else _count_by_partition(near, manifest),
        )

    def read_period(self, period: object) -> DataFrame:
        """Read the current rows of one period, pruning the partitions of other periods."""
        manifest = self._manifest()
        period_df = self.spark.range(1).select(lit(period).alias(manifest["period"]))
        period_id = period_df.select(_period_id(period_df, manifest)).first()[0]
        df = self._scan(
            manifest,
            [
                part
                for part in manifest["parts"]
                if _parse_period_id(part) == str(period_id)
            ],
        )
        return df.filter(col(manifest["period"]) == period)

    def write(
        self,
        df: DataFrame,
        period: str = "season",
        league_buckets: int = 1,
        counts: DataFrame | None = None,
    ) -> None:
        """Overwrite the store with ``df``, using at least ``league_buckets`` buckets per period.

        The input is materialized to count its rows. If the rows are mostly distinct, skip that copy by passing
        ``counts``: the exact ``count`` for each ``league_id`` and period.
        """
        previous = (
            manifests.read_latest_manifest(self.spark, self.path) and self._manifest()
        )
        manifest = _new_manifest(df.schema, period, league_buckets=league_buckets)
        manifests.commit(
            self.spark, self.path, self._with_rows(manifest, df, counts), previous
        )

    def start_with(
        self, df: DataFrame, period: str = "season", counts: DataFrame | None = None
    ) -> "Store":
        """Initialize the store with ``df`` if it does not exist."""
        if not self.exists():
            self.write(df, period, counts=counts)
        return self

    def start_empty(
        self, schema: StructType, period: str = "season", order: Sequence[str] = ()
    ) -> "Store":
        """Create an empty store if none exists. Its files will be sorted by ``order``."""
        if not self.exists():
            manifests.commit(
                self.spark, self.path, _new_manifest(schema, period, order), after=None
            )
        return self

    def append(self, df: DataFrame) -> None:
        """Append ``df``. Existing rows are rewritten only if their period needs rebucketing."""
        manifest = self._manifest()
        manifests.commit(self.spark, self.path, self._with_rows(manifest, df), manifest)

    def replace(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Replace the stored rows that match ``keys_df`` with ``df``, whose rows must all match ``keys_df``.

        ``keys_df`` holds the key columns, which must include ``league_id`` and the period column.
        """
        manifest = self._manifest()
        affected_parts = _count_by_partition(keys_df, manifest)
        if not affected_parts:
            return
        retained_df = join_null_safe(
            self._scan(manifest, affected_parts), keys_df, keys_df.columns, "left_anti"
        )
        updated = self._with_rows(
            _drop_partitions(manifest, affected_parts), retained_df.unionByName(df)
        )
        manifests.commit(self.spark, self.path, updated, manifest)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing all stored rows with matching ``keys`` and inserting rows with new keys."""
        self.replace(df.select(*keys), df)

    def add_missing_columns(self, schema: StructType) -> list[str]:
        """Add any missing columns from ``schema`` and return their names. They are null for existing rows."""
        manifest = self._manifest()
        stored = StructType.fromJson(manifest["schema"])
        missing = [
            StructField(column.name, column.dataType)
            for column in schema
            if column.name not in stored.names
        ]
        if missing:
            updated = manifest | {
                "schema": StructType(stored.fields + missing).jsonValue()
            }
            manifests.commit(self.spark, self.path, updated, manifest)
        return [column.name for column in missing]

    def superseded_folders(self) -> list[str]:
        """List the folders the current manifest does not reference. They are safe to delete while no job is running."""
        all_folders = (
            f"{self.path}/{folder}/{part}"
            for folder in manifests.list_data_folders(self.spark, self.path)
            for part in self._parts_in(folder)
        )
        return sorted(set(all_folders) - self._folders_in_use())

    def remove_superseded(self) -> list[str]:
        """Delete the superseded folders written by this instance and return their paths.

        Call only when no reader needs an older snapshot. Folders from other runs stay; see :meth:`superseded_folders`.
        """
        unused = sorted(self._written - self._folders_in_use())
        for folder in unused:
            fs, hadoop_path = filesystem.get_fs_and_path(self.spark, folder)
            fs.delete(hadoop_path, True)
            self._written.remove(folder)
        return unused

    def _manifest(self) -> dict:
        manifest = manifests.read_latest_manifest(self.spark, self.path)
        if manifest is None or manifest["kind"] != _STORE_FORMAT:
            raise ValueError(f"{self.path} is not a store")
        return manifest

    def _folders(self, manifest: dict, parts: Iterable[str]) -> list[str]:
        return [
            f"{self.path}/{folder}/{part}"
            for part in parts
            for folder in manifest["parts"].get(part, {})
        ]

    def _folders_in_use(self) -> set[str]:
        manifest = self._manifest()
        return set(self._folders(manifest, manifest["parts"]))

    def _parts_in(self, folder: str) -> list[str]:
        return [
            name
            for name in filesystem.list_names(self.spark, f"{self.path}/{folder}")
            if name.startswith("part=")
        ]

    def _scan(self, manifest: dict, parts: Iterable[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = self._folders(manifest, parts)
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_table(self.spark, schema)
        )

    def _with_rows(
        self, manifest: dict, df: DataFrame, counts: DataFrame | None = None
    ) -> dict:
        """Write ``df`` to a new data folder and return an uncommitted manifest that includes it."""
        folder = manifests.new_data_folder_name()
        with staging_scope():
            df = enforce_schema(df, StructType.fromJson(manifest["schema"]))
            # The salt must be the same on task retries, and only rows read directly from files have a stable order.
            if counts is None:
                df, salt = materialize(df), monotonically_increasing_id() + F.hash(
                    spark_partition_id()
                )
                counts = _to_unit_counts(df, manifest)
            else:
                salt = xxhash64(*df.columns)
                counts = materialize(
                    counts.select("league_id", manifest["period"], "count")
                )
            sizes = _sum_by_partition(counts, manifest)
            if resizes := _plan_bucket_resizes(manifest, sizes):
                rebucket_parts = [
                    part
                    for part in manifest["parts"]
                    if _parse_period_id(part) in resizes
                ]
                rebucket_df = self._scan(manifest, rebucket_parts)
                df, counts = df.unionByName(rebucket_df), counts.unionByName(
                    _to_unit_counts(rebucket_df, manifest)
                )
                manifest = _drop_partitions(manifest, rebucket_parts) | {
                    "buckets": manifest["buckets"] | resizes
                }
                sizes = _sum_by_partition(counts, manifest)
            partitioned_df = _repartition_for_write(
                df.withColumn("part", _partition_id(df, manifest)), sizes, salt
            )
            sorted_df = partitioned_df.sortWithinPartitions("part", *manifest["order"])
            sorted_df.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        if set(self._parts_in(folder)) != sizes.keys():
            raise ValueError(
                f"the rows for {self.path} do not have the leagues and periods that were counted"
            )
        self._written.update(f"{self.path}/{folder}/{part}" for part in sizes)
        stored = manifest["parts"]
        return manifest | {
            "parts": stored
            | {part: stored.get(part, {}) | {folder: n} for part, n in sizes.items()}
        }


def _repartition_for_write(
    df: DataFrame, sizes: dict[str, int], salt: Column
) -> DataFrame:
    """Salt large partitions across writers and give small ones a single file. Task count scales with row count."""
    n_rows = sum(sizes.values())
    limit = max_group_rows(df.sparkSession)
    if n_rows <= limit:
        return df.hint("rebalance", "part")
    splits = {
        _parse_partition_id(part): math.ceil(size / limit)
        for part, size in sizes.items()
        if size > limit
    }
    map_args = ", ".join(
        f"{partition_id}L, {n_writers}"
        for partition_id, n_writers in ({0: 1} | splits).items()
    )
    n_writers = coalesce(try_element_at(expr(f"map({map_args})"), col("part")), lit(1))
    n_tasks = estimate_task_count(df.sparkSession, n_rows)
    return repartition_compressed(
        df, pmod(F.hash("part") + F.abs(salt % n_writers), lit(n_tasks)), n_tasks
    )


def _new_manifest(
    schema: StructType, period: str, order: Sequence[str] = (), league_buckets: int = 1
) -> dict:
    """Build an empty manifest. ``buckets`` tracks resized periods' bucket counts; ``parts`` tracks rows per folder."""
    return {
        "kind": _STORE_FORMAT,
        "schema": schema.toNullable().jsonValue(),
        "period": period,
        "order": list(order),
        "league_buckets": league_buckets,
        "buckets": {},
        "parts": {},
    }


def _drop_partitions(manifest: dict, parts: Iterable[str]) -> dict:
    return manifest | {
        "parts": {
            part: manifest["parts"][part]
            for part in manifest["parts"].keys() - set(parts)
        }
    }


def _plan_bucket_resizes(manifest: dict, added: dict[str, int]) -> dict[str, int]:
    """Return new bucket counts for periods that need at least double their current count, so rewrites stay rare."""
    totals = Counter()
    for part, n_rows in [
        *added.items(),
        *((part, sum(sizes.values())) for part, sizes in manifest["parts"].items()),
    ]:
        totals[_parse_period_id(part)] += n_rows
    targets = {
        period: min(_MAX_BUCKETS, round(math.sqrt(n_rows / _BUCKET_SCALE)))
        for period, n_rows in totals.items()
    }
    return {
        period: n
        for period, n in targets.items()
        if n >= 2 * manifest["buckets"].get(period, manifest["league_buckets"])
    }


def _period_id(df: DataFrame, manifest: dict) -> Column:
    """Encode the period as its start year, or as ``yyyyDDD`` for a date. Invalid or out-of-range periods get 0."""
    period = col(manifest["period"])
    data_type = df.schema[manifest["period"]].dataType
    if isinstance(data_type, DateType):
        year = F.year(period)
        period_id = F.year(period) * 1000 + dayofyear(period)
    else:
        year = period_id = (
            season_start(period) if isinstance(data_type, StringType) else period
        )
    return (
        when(year.between(_FIRST_YEAR, _LAST_YEAR), period_id)
        .otherwise(0)
        .cast("bigint")
    )


def _parse_partition_id(part: str) -> int:
    return int(part.removeprefix("part="))


def _parse_period_id(part: str) -> str:
    return str(_parse_partition_id(part) // _MAX_BUCKETS)


def _partition_id(df: DataFrame, manifest: dict) -> Column:
    period_id = _period_id(df, manifest)
    default_buckets = manifest["league_buckets"]
    map_args = ", ".join(
        f"{period}L, {n}"
        for period, n in ({"0": default_buckets} | manifest["buckets"]).items()
    )
    n_buckets = coalesce(
        try_element_at(expr(f"map({map_args})"), period_id), lit(default_buckets)
    )
    return period_id * _MAX_BUCKETS + pmod(
        xxhash64(col("league_id").cast("bigint")), n_buckets
    )


def _count_by_partition(df: DataFrame, manifest: dict) -> dict[str, int]:
    """Count the rows of ``df`` per store partition. The partitioning scheme bounds the size of the result."""
    return _sum_by_partition(_to_unit_counts(df, manifest), manifest)


def _to_unit_counts(df: DataFrame, manifest: dict) -> DataFrame:
    return df.select("league_id", manifest["period"], lit(1).alias("count"))


def _sum_by_partition(counts: DataFrame, manifest: dict) -> dict[str, int]:
    totals_df = counts.groupBy(_partition_id(counts, manifest).alias("part")).sum(
        "count"
    )
    return {
        f"part={partition_id}": n_rows for partition_id, n_rows in totals_df.collect()
    }

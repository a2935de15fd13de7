"""Skew-tolerant window functions that stay parallel when a group is too large for one task.

A team's season is normally a few dozen rows, but duplicates from a scraper can make it arbitrarily large.
Operators therefore define their windows against :class:`Windows` and run through :func:`apply_per_group`,
which uses native window functions for regular groups and :class:`DistributedWindows` for skewed ones. Both
return the same rows.
"""

from collections.abc import Callable, Mapping, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
)

from touchline.plans.limits import max_group_rows, estimate_task_count
from touchline.plans.relational import join_null_safe
from touchline.plans.staging import materialize, estimate_source_bytes

Keys = Sequence[str]
Order = Sequence[Column | str]
Measures = Mapping[str, Column]

# Expected number of sampled rows for a group at the size limit, which estimates its size to within about 10%.
_SKEW_SAMPLE_HITS = 100
# Assumed on-disk row size. Tables smaller than one maximum-size group of such rows are not sampled.
_STORED_BYTES_PER_ROW = 32


def _with_window_columns(
    df: DataFrame, measures: Measures, window: WindowSpec
) -> DataFrame:
    return df.withColumns(
        {name: measure.over(window) for name, measure in measures.items()}
    )


class Windows:
    """Window functions that process each group in a single task. Every method adds one column per measure."""

    def running(
        self, df: DataFrame, keys: Keys, order: Order, measures: Measures
    ) -> DataFrame:
        """Add cumulative non-null sums, counts, row numbers or dense ranks. A sum may overwrite its input column."""
        window = Window.partitionBy(*keys).orderBy(*order)
        return _with_window_columns(
            df,
            measures,
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow),
        )

    def trailing(
        self,
        df: DataFrame,
        keys: Keys,
        order: Order,
        frame: tuple[int, int],
        measures: Measures,
    ) -> DataFrame:
        """Add arbitrary aggregates over a short row frame, such as ``(-5, -1)``, that has no following rows."""
        return _with_window_columns(
            df, measures, Window.partitionBy(*keys).orderBy(*order).rowsBetween(*frame)
        )

    def earlier(
        self,
        df: DataFrame,
        keys: Keys,
        period: str,
        lookback: int | None,
        measures: Measures,
    ) -> DataFrame:
        """Add sums or counts over the preceding ``lookback`` periods (all if ``None``), or 0 if there are none."""
        start = Window.unboundedPreceding if lookback is None else -lookback
        window = Window.partitionBy(*keys).orderBy(period).rangeBetween(start, -1)
        return _with_window_columns(df, measures, window).fillna(0, list(measures))

    def overall(self, df: DataFrame, keys: Keys, measures: Measures) -> DataFrame:
        """Add arbitrary aggregates over each row's entire group."""
        return _with_window_columns(df, measures, Window.partitionBy(*keys))


class DistributedWindows(Windows):
    """Equivalent to :class:`Windows`, but a group can span multiple tasks. The input is read more than once."""

    def running(
        self, df: DataFrame, keys: Keys, order: Order, measures: Measures
    ) -> DataFrame:
        """Accumulate within each range partition, then offset by the totals of the preceding partitions."""
        partition_keys = [*keys, "_slice"]
        offset_cols = {name: f"_before_{name}" for name in measures}
        partial_measures = {**measures, "_row": row_number()}
        partial_df = materialize(
            super().running(
                _range_partition(df, keys, order),
                partition_keys,
                order,
                partial_measures,
            )
        )
        partition_totals = partial_df.groupBy(*partition_keys).agg(
            *(max_by(name, "_row").alias(offset_cols[name]) for name in measures)
        )
        offsets = super().earlier(
            partition_totals,
            keys,
            "_slice",
            None,
            {offset_col: F.sum(offset_col) for offset_col in offset_cols.values()},
        )
        totals = {
            name: (col(name) + col(offset_cols[name])).cast(
                partial_df.schema[name].dataType
            )
            for name in measures
        }
        return (
            _join_summary(partial_df, offsets, partition_keys)
            .withColumns(totals)
            .drop("_slice", "_row", *offset_cols.values())
        )

    def trailing(
        self,
        df: DataFrame,
        keys: Keys,
        order: Order,
        frame: tuple[int, int],
        measures: Measures,
    ) -> DataFrame:
        """Aggregate within each range partition, then recompute its first rows using the previous one's last rows."""
        lookback = -frame[0]
        partition_keys = [*keys, "_slice"]
        boundary_flags = {
            "_is_head": lag(lit(False), lookback, True),
            "_is_tail": lead(lit(False), lookback, True),
        }
        flagged_df = _with_window_columns(
            _range_partition(df, keys, order),
            boundary_flags,
            Window.partitionBy(*partition_keys).orderBy(*order),
        )
        partial_df = materialize(
            super().trailing(flagged_df, partition_keys, order, frame, measures)
        )
        boundary_df = super().trailing(
            partial_df.filter("_is_head OR _is_tail"), keys, order, frame, measures
        )
        return (
            partial_df.filter("NOT _is_head")
            .unionByName(materialize(boundary_df.filter("_is_head")))
            .drop("_slice", *boundary_flags)
        )

    def earlier(
        self,
        df: DataFrame,
        keys: Keys,
        period: str,
        lookback: int | None,
        measures: Measures,
    ) -> DataFrame:
        """Pre-aggregate by period so that the window processes one row per period."""
        period_totals = df.groupBy(*keys, period).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        prior_totals = super().earlier(
            period_totals,
            keys,
            period,
            lookback,
            {name: F.sum(name) for name in measures},
        )
        return _join_summary(df, prior_totals, [*keys, period])

    def overall(self, df: DataFrame, keys: Keys, measures: Measures) -> DataFrame:
        """Aggregate with map-side combining and join the result back."""
        totals = df.groupBy(*keys).agg(
            *(measure.alias(name) for name, measure in measures.items())
        )
        return _join_summary(df, totals, keys)


def _range_partition(df: DataFrame, keys: Keys, order: Order) -> DataFrame:
    """Range-partition ``df`` and add the partition ID as ``_slice``. Rows with equal sort keys stay together.

    Range boundaries are stable across task retries but resampled per action, so only one action may read the result.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = df.repartitionByRange(n_partitions, *keys, *order).withColumn(
        "_slice", spark_partition_id()
    )
    return partitioned_df.repartitionById(n_partitions, "_slice")


def _join_summary(df: DataFrame, summary: DataFrame, keys: Keys) -> DataFrame:
    """Left-join a summary with one row per group to ``df``.

    Materializing the summary lets Spark broadcast it if it is small, or split skewed join partitions if it is large.
    """
    return join_null_safe(df, materialize(summary), keys, "left")


Calculation = Callable[[DataFrame, Windows], DataFrame]
Step = Callable[[DataFrame], DataFrame]


class Probe:
    """Detects groups that are too large for one task, using a small sample of key columns taken once.

    Sizes are estimates. They affect only a group's execution strategy and the task count, never the result.
    """

    def __init__(self, df: DataFrame, columns: Keys):
        self._limit = max_group_rows(df.sparkSession)
        self._most_hits = min(self._limit, _SKEW_SAMPLE_HITS)
        self._sample = None
        if estimate_source_bytes(df) >= self._limit * _STORED_BYTES_PER_ROW:
            self._sample = materialize(
                df.select(*columns).sample(self._most_hits / self._limit, seed=0)
            )

    @property
    def is_small(self) -> bool:
        """Whether the table was too small to be worth sampling."""
        return self._sample is None

    def _n_tasks(self) -> int:
        return estimate_task_count(
            self._sample.sparkSession,
            self._sample.count() * self._limit / self._most_hits,
        )

    def hot_groups(self, keys: Keys) -> DataFrame | None:
        """Return the keys of groups estimated to exceed the size limit, or ``None`` if there are none."""
        if self.is_small:
            return None
        hot_keys = materialize(
            self._sample.groupBy(*keys)
            .count()
            .filter(col("count") > self._most_hits)
            .select(*keys)
        )
        return None if hot_keys.isEmpty() else hot_keys

    def within(self, groups: DataFrame) -> "Probe":
        """Return a copy of this probe with its sample filtered to the keys in ``groups``."""
        filtered_probe = copy(self)
        filtered_probe._sample = join_null_safe(
            self._sample, groups, groups.columns, "left_semi"
        )
        return filtered_probe

    def deal(self, df: DataFrame, keys: Keys, in_order: bool) -> DataFrame:
        """Repartition by ``keys``, keeping the partition size bounded as the table grows.

        ``in_order`` selects range partitioning, which costs an extra scan of ``df``. In return, adjacent groups are
        co-located, which compresses better, and sorting the result by ``keys`` needs no further shuffle.
        """
        if self.is_small:
            return df.repartition(*keys)
        return (df.repartitionByRange if in_order else df.repartition)(
            self._n_tasks(), *keys
        )


def hot_groups(df: DataFrame, keys: Keys) -> DataFrame | None:
    """Return the keys of groups estimated to be too large for one task, or ``None`` if there are none."""
    return Probe(df, keys).hot_groups(keys)


def _split_hot_groups(
    df: DataFrame, keys: Keys, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows from regular groups and rows that match ``hot_keys``."""
    df = materialize(df)
    return join_null_safe(df, hot_keys, keys, "left_anti"), join_null_safe(
        df, hot_keys, keys, "left_semi"
    )


def apply_per_group(
    df: DataFrame,
    keys: Keys,
    transform: Calculation,
    probe: Probe | None = None,
    bulk_transform: Step | None = None,
) -> DataFrame:
    """Apply a transformation that processes each group of ``keys`` independently.

    Regular groups are shuffled once, however many windows and aggregates within ``keys`` follow. ``probe`` may come
    from a cheaper table with the same groups; ``df`` is then computed only once, regardless of execution strategy.
    ``bulk_transform`` is a faster equivalent of ``transform``, used on a large table's repartitioned regular groups.
    """
    allow_rescan = probe is None
    probe = probe or Probe(df, keys)
    regular_transform = (
        bulk_transform
        if bulk_transform and not probe.is_small
        else lambda partitioned_df: transform(partitioned_df, Windows())
    )
    hot_keys = probe.hot_groups(keys)
    if hot_keys is None:
        return regular_transform(probe.deal(df, keys, in_order=allow_rescan))
    regular_df, skewed_df = _split_hot_groups(df, keys, hot_keys)
    skewed_df = materialize(skewed_df.hint("rebalance"))
    return regular_transform(probe.deal(regular_df, keys, in_order=True)).unionByName(
        transform(skewed_df, DistributedWindows())
    )


def apply_with_shared_shuffle(
    df: DataFrame,
    keys: Keys,
    shared_transform: Step,
    fallback_transform: Callable[[DataFrame, Probe], DataFrame],
    probe: Probe,
) -> DataFrame:
    """Apply several transformations whose groups are all nested within groups of ``keys``.

    Groups of ``keys`` known to fit in one task are shuffled once and passed to ``shared_transform``. The remaining
    rows and their subset of the probe are passed to ``fallback_transform``, which shuffles for each transformation.
    """
    if probe.is_small:
        return fallback_transform(df, probe)
    hot_keys = probe.hot_groups(keys)
    if hot_keys is None:
        return shared_transform(probe.deal(df, keys, in_order=True))
    regular_df, skewed_df = _split_hot_groups(df, keys, hot_keys)
    return shared_transform(probe.deal(regular_df, keys, in_order=True)).unionByName(
        fallback_transform(skewed_df, probe.within(hot_keys))
    )

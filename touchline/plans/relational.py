"""DataFrame helpers for unions, joins, top-N selection and repartitioning."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str = "ranking",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each map task emits at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order, 1, "_position").drop("_position")


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        max(
            min_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *keys,
    )

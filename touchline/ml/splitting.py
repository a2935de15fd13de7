"""Exact stratified splits and samples, and class weights."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    col,
    count,
    floor,
    least,
    lit,
    posexplode,
    row_number,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.defaults import SEED
from touchline.functions.scores import outcome_counts
from touchline.plans.limits import max_group_rows, estimate_task_count
from touchline.plans.staging import materialize
from touchline.plans.windows import Windows

TEST_FRACTION = 0.2
N_FOLDS = 5


def stratified_split(
    df: DataFrame,
    by: Sequence[str] = (),
    test_fraction: float = TEST_FRACTION,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``subset``, which is ``test`` for a fraction of each class (rounded down), and ``fold`` for training rows.

    Rows are ordered by a hash of ``match_id``, so the split does not depend on input order or partitioning.
    A class can hold a third of the rows or more, so rows are numbered within hash buckets and then
    offset by the cumulative size of the preceding buckets.
    """
    stratum_keys, windows = [*by, "result"], Windows()
    bucket_keys = [*stratum_keys, "_bucket"]
    n_rows = df.count()
    bucket_bits = (4 + n_rows // max_group_rows(df.sparkSession)).bit_length()
    row_hash = xxhash64(lit(seed), "match_id")
    hashed = df.withColumns(
        {"_lot": row_hash, "_bucket": shiftright(row_hash, 64 - bucket_bits)}
    )

    buckets = hashed.groupBy(*bucket_keys).agg(count("*").alias("_size"))
    buckets = windows.earlier(
        buckets, stratum_keys, "_bucket", None, {"_before": F.sum("_size")}
    )
    buckets = windows.overall(buckets, stratum_keys, {"_total": F.sum("_size")})
    if n_rows > max_group_rows(df.sparkSession):
        hashed = hashed.repartition(
            estimate_task_count(df.sparkSession, n_rows), *bucket_keys
        )
    ranked = windows.running(
        hashed, bucket_keys, ["_lot", "match_id"], {"_number": row_number()}
    ).join(buckets, bucket_keys)

    n_test = floor(col("_total") * lit(Decimal(str(test_fraction)))).cast("bigint")
    train_index = col("_before") + col("_number") - 1 - n_test
    return ranked.select(
        *df.columns,
        when(train_index < 0, "test").otherwise("train").alias("subset"),
        when(train_index >= 0, train_index % n_folds).cast("int").alias("fold"),
    )


def balanced_sample(
    df: DataFrame, max_rows: int, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Sample at most ``max_rows`` rows per model and add a ``weight`` column that balances the classes.

    Each class keeps its proportion, and at least one row. Rows are sampled by a hash of ``match_id`` and prefiltered
    to about twice the quota before the shuffle, which keeps the window partitions small.
    """
    stratum_keys = [*by, "result"]
    model_window = Window.partitionBy(struct(lit(0), *by))
    n = col("_n")
    total = F.sum("_n").over(model_window)
    n_classes = count("*").over(model_window)
    quota = when(total <= max_rows, n).otherwise(
        least(n, floor((max_rows - n_classes) * (n / total)) + 1)
    )
    quotas = (
        df.groupBy(*stratum_keys)
        .agg(count("*").alias("_n"))
        .withColumn("_quota", quota)
    )
    weighted_quotas = materialize(
        quotas.withColumn("weight", avg("_quota").over(model_window) / col("_quota"))
    )
    uniform_hash = xxhash64(lit("sample"), lit(seed), "match_id") / 2.0**64 + 0.5
    return (
        df.join(weighted_quotas, stratum_keys)
        .filter(uniform_hash * n < 2 * col("_quota") + 100)
        .withColumn(
            "_place",
            row_number().over(
                Window.partitionBy(*stratum_keys).orderBy(uniform_hash, "match_id")
            ),
        )
        .filter(col("_place") <= col("_quota"))
        .select(*df.columns, "weight")
    )


def select_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a :func:`stratified_split`."""
    return split_df.filter(col("subset") == "train")


def select_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the held-out test rows of a :func:`stratified_split`."""
    return split_df.filter(col("subset") == "test")


def class_counts(split_df: DataFrame) -> DataFrame:
    """Count the rows of each outcome per ``subset``, to verify that a split preserved the class proportions."""
    return split_df.groupBy("subset").agg(
        count("*").alias("n"), *outcome_counts(col("result"))
    )


def class_weights(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the count ``n`` and the balanced class ``weight`` for each observed ``result``."""
    counts = array(*outcome_counts(col("result")))
    mean_class_size = try_divide(count("result"), size(array_remove(counts, 0)))
    return (
        df.groupBy(*by)
        .agg(counts.alias("counts"), mean_class_size.alias("per_class"))
        .select("*", posexplode("counts").alias("result", "n"))
        .filter(col("n") > 0)
        .select(*by, "result", "n", (col("per_class") / col("n")).alias("weight"))
    )

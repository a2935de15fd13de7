"""Measure feature drift between each league's pending fixtures and a model's training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from touchline.operators.features import ENGINEERED_FEATURES
from touchline.plans.staging import materialize
from touchline.plans.windows import Windows, apply_per_group


def with_cumulative_counts(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the cumulative count ``up_to`` and the ``total`` per ``keys`` to a histogram of ``value`` and ``count``."""

    def add_counts(df: DataFrame, windows: Windows) -> DataFrame:
        df = windows.running(df, keys, ["value"], {"up_to": F.sum("count")})
        return windows.overall(df, keys, {"total": F.sum("count")})

    return apply_per_group(histogram, keys, add_counts)


def feature_drift(baseline: DataFrame, pending: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov ``distance`` of ``pending`` from all of ``baseline`` per league and feature.

    Both inputs are aggregated to histograms first. The largest CDF difference lies at or just below one of the league's
    pending values, so the baseline CDF is only evaluated there. ``n_outside`` counts values outside the baseline range.
    """
    pending_cdf = materialize(
        with_cumulative_counts(
            _build_histogram(pending, ["league_id"]), ["league_id", "feature"]
        )
    )
    eval_points = pending_cdf.select("feature", "value", lit(0).alias("count"))
    counts = (
        _build_histogram(baseline, [])
        .unionByName(eval_points)
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
    )
    baseline_cdf = materialize(
        with_cumulative_counts(counts, ["feature"]).filter(col("total") > 0)
    )

    def build_cdf_columns(prefix: str) -> list[Column]:
        n_below = col("up_to") - col("count")
        return [
            try_divide("up_to", "total").alias(f"{prefix}_at"),
            try_divide(n_below, "total").alias(f"{prefix}_below"),
        ]

    median = F.min(when(2 * col("up_to") >= col("total"), col("value")))
    cdf_diff = greatest(
        *(
            F.abs(col(f"own_{suffix}") - col(f"known_{suffix}"))
            for suffix in ("at", "below")
        )
    )
    is_out_of_range = (col("known_at") == 0) | (col("known_below") == 1)
    baseline_stats = baseline_cdf.groupBy("feature").agg(
        F.max("total").alias("n_train"), median.alias("train_median")
    )
    return (
        pending_cdf.select("*", *build_cdf_columns("own"))
        .join(
            baseline_cdf.select("feature", "value", *build_cdf_columns("known")),
            ["feature", "value"],
        )
        .groupBy("league_id", "feature")
        .agg(
            F.sum("count").alias("n_pending"),
            F.max(cdf_diff).alias("distance"),
            median.alias("pending_median"),
            F.sum(when(is_out_of_range, col("count")).otherwise(0)).alias("n_outside"),
        )
        .join(baseline_stats, "feature")
        .select(
            "league_id",
            "feature",
            "n_train",
            "n_pending",
            "distance",
            "train_median",
            "pending_median",
            "n_outside",
        )
    )


def _build_histogram(features: DataFrame, keys: list[str]) -> DataFrame:
    return (
        features.unpivot(keys, ENGINEERED_FEATURES, "feature", "value")
        .groupBy(*keys, "feature", "value")
        .count()
    )

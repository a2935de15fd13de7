"""Approximate summaries built on fixed-size mergeable sketches, so shuffle cost does not grow with group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from touchline.functions.scores import result_symbol
from touchline.functions.teams import sorted_team_pair
from touchline.operators.cleaning import select_keyed_rows
from touchline.operators.features import ENGINEERED_FEATURES

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# Quantiles are within 1/500 of the true rank, and distinct counts have a standard error of 0.8%.
_QUANTILE_ACCURACY = 500
_HLL_PRECISION = 14


def _approx_quantiles(column: str) -> Column:
    return percentile_approx(
        col(column).cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )


def _quantile_columns() -> list[Column]:
    return [
        col("quantiles")[index].alias(name) for index, name in enumerate(_QUANTILES)
    ]


def confidence_quantiles(scored: DataFrame) -> DataFrame:
    """Compute approximate confidence quantiles per model and predicted outcome."""
    return (
        scored.filter(col("confidence").between(0, 1))
        .groupBy("model_id", result_symbol(col("prediction")).alias("pred"))
        .agg(count("*").alias("n"), _approx_quantiles("confidence").alias("quantiles"))
        .select("model_id", "pred", "n", *_quantile_columns())
    )


def feature_quantiles(features: DataFrame) -> DataFrame:
    """Compute approximate quantiles of each engineered feature for home wins, away wins and draws."""
    return (
        features.dropna(subset="result")
        .groupBy("result")
        .agg(
            count("*").alias("n"),
            *(_approx_quantiles(name).alias(name) for name in ENGINEERED_FEATURES)
        )
        .unpivot(["result", "n"], ENGINEERED_FEATURES, "feature", "quantiles")
        .select("feature", "result", "n", *_quantile_columns())
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from an HLL sketch, independent of row order.

    An unmerged sketch reports a running estimate that depends on row order. A union with itself leaves the registers
    unchanged and forces the estimate to be computed from them.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def season_coverage(matches: DataFrame) -> DataFrame:
    """Count fixtures and estimate distinct teams and pairings per season, with a total row across all seasons."""

    def build_sketch(*columns: Column | str) -> Column:
        return hll_sketch_agg(xxhash64("league_id", *columns), _HLL_PRECISION)

    season_sketches = (
        select_keyed_rows(matches)
        .groupBy("season")
        .agg(
            count("*").alias("n"),
            hll_union(build_sketch("home_team"), build_sketch("away_team")).alias(
                "teams"
            ),
            build_sketch(*sorted_team_pair().values()).alias("pairings"),
        )
    )
    estimates = [
        coalesce(F.sum("n"), lit(0)).alias("n_fixtures"),
        _estimate_distinct_count(hll_union_agg("teams")).alias("approx_teams"),
        _estimate_distinct_count(hll_union_agg("pairings")).alias("approx_pairings"),
    ]
    per_season = season_sketches.groupBy(lit(False).alias("is_total"), "season").agg(
        *estimates
    )
    return per_season.unionByName(
        season_sketches.agg(
            lit(True).alias("is_total"), lit("all").alias("season"), *estimates
        )
    )

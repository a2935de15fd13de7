"""Convert features to model inputs: target encoding of categorical columns, then min-max scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    try_divide,
    when,
)

from touchline.operators.features import ENGINEERED_FEATURES
from touchline.plans.staging import materialize_in_memory, materialize

CATEGORICAL_COLUMNS = ["season", "home_team", "away_team"]
ORIGINAL_INPUTS = ["season", "division", "matchday", "home_team", "away_team"]
MODEL_INPUTS = [*ORIGINAL_INPUTS, "season_start", *ENGINEERED_FEATURES]


def materialize_statistics(statistics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize a table with a few rows per model: in memory for a single model, otherwise on disk."""
    return materialize(statistics) if by else materialize_in_memory(statistics)


def _with_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add the columns of ``statistics``, which has one row per model. Rows without a fitted model are dropped."""
    if by:
        return df.join(statistics, list(by))
    values = statistics.first().asDict()
    literals = {
        name: lit(value).cast(statistics.schema[name].dataType)
        for name, value in values.items()
    }
    return df.withColumns(literals).filter(lit(None not in values.values()))


@dataclass(frozen=True)
class TargetEncoder:
    """Encodes each season and team name as its smoothed mean outcome class within its league.

    A category with fewer than two training rows falls back to the prior, the mean class of all training rows. The
    category table grows with the data, so it is joined and never collected to the driver.
    """

    by: list[str]
    categories: DataFrame
    priors: DataFrame

    @classmethod
    def fit(cls, train: DataFrame, by: Sequence[str] = ()) -> "TargetEncoder":
        """Fit all three categorical columns in one aggregation."""
        category_map = map_from_arrays(
            lit(CATEGORICAL_COLUMNS), array(*CATEGORICAL_COLUMNS)
        )
        categories = materialize(
            train.select("*", explode(category_map).alias("input", "category"))
            .groupBy(*_group_keys(by), "input", "category")
            .agg(count("*").alias("_n"), F.sum("result").alias("_sum"))
        )
        priors = categories.groupBy(*by).agg(
            try_divide(F.sum("_sum"), F.sum("_n")).alias("_prior")
        )
        return cls(list(by), categories, materialize_statistics(priors, by))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``season_enc``, ``home_team_enc`` and ``away_team_enc``."""
        n = col("_n")
        total = col("_sum")
        prior = col("_prior")
        encoded = when(n > 1, (total + prior) / (n + 1)).otherwise(prior)
        df = _with_statistics(df, self.priors, self.by)
        for name in CATEGORICAL_COLUMNS:
            stats = (
                self.categories.filter(col("input") == name)
                .drop("input")
                .withColumnRenamed("category", name)
            )
            df = df.join(stats, [*_group_keys(self.by), name], "left")
            df = df.withColumn(f"{name}_enc", encoded).drop("_n", "_sum")
        return df.drop("_prior")


def _group_keys(by: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*by, "league_id"]))


@dataclass(frozen=True)
class RangeScaler:
    """Min-max scales each input's training range to [0, 1], without clipping. A constant input is only shifted."""

    by: list[str]
    inputs: list[str]
    ranges: DataFrame

    @classmethod
    def fit(
        cls, encoded: DataFrame, inputs: Sequence[str], by: Sequence[str] = ()
    ) -> "RangeScaler":
        """Record the input order and compute the range of each input."""
        exprs = _aligned_feature_exprs(encoded, inputs)
        mins = ", ".join(f"min({expr})" for expr in exprs)
        spans = ", ".join(
            f"if(max({expr}) > min({expr}), max({expr}) - min({expr}), 1)"
            for expr in exprs
        )
        ranges = encoded.groupBy(*by).agg(
            F.expr(f"array({mins}) AS _lows"), F.expr(f"array({spans}) AS _spans")
        )
        return cls(list(by), list(inputs), materialize_statistics(ranges, by))

    def transform(self, encoded: DataFrame) -> DataFrame:
        """Add the ``inputs`` array column, in training order. A null or missing input is treated as 0."""
        indexed_exprs = enumerate(_aligned_feature_exprs(encoded, self.inputs))
        scaled = ", ".join(
            f"({expr} - _lows[{i}]) / _spans[{i}]" for i, expr in indexed_exprs
        )
        with_ranges = _with_statistics(encoded, self.ranges, self.by)
        return with_ranges.withColumn("inputs", F.expr(f"array({scaled})")).drop(
            "_lows", "_spans"
        )


def _aligned_feature_exprs(encoded: DataFrame, inputs: Sequence[str]) -> list[str]:
    available_cols = set(encoded.columns)
    source_cols = (
        f"{name}_enc" if name in CATEGORICAL_COLUMNS else name for name in inputs
    )
    return [
        f"coalesce(double(`{column}`), 0D)" if column in available_cols else "0D"
        for column in source_cols
    ]


@dataclass(frozen=True)
class InputPreparer:
    """Combines a target encoder and a scaler fitted on the same rows."""

    encoder: TargetEncoder
    scaler: RangeScaler

    @classmethod
    def fit_transform(
        cls,
        train: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        by: Sequence[str] = (),
    ) -> tuple["InputPreparer", DataFrame]:
        """Fit on feature rows that have a ``result``. Also return them with ``inputs``, running the joins only once."""
        encoder = TargetEncoder.fit(train, by)
        encoded = materialize(
            encoder.transform(train).drop(*CATEGORICAL_COLUMNS, "score")
        )
        scaler = RangeScaler.fit(encoded, inputs, by)
        return cls(encoder, scaler), scaler.transform(encoded)

    def transform(self, features: DataFrame) -> DataFrame:
        """Add the ``inputs`` array column to ``features``."""
        missing = {
            name: lit(None).cast("string")
            for name in CATEGORICAL_COLUMNS
            if name not in features.columns
        }
        encoded = self.encoder.transform(features.withColumns(missing)).drop(
            *(f"{name}_enc" for name in missing)
        )
        return self.scaler.transform(encoded).select(*features.columns, "inputs")

    def as_columns(self, features: DataFrame) -> DataFrame:
        """Return ``match_id`` and one named column per scaled input."""
        select_exprs = (
            f"inputs[{i}] AS `{name}`" for i, name in enumerate(self.scaler.inputs)
        )
        return self.transform(features).selectExpr("match_id", *select_exprs)

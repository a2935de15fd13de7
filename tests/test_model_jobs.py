"""End-to-end tests for the training and prediction jobs on the supplied tables."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import count, expr

from tests.support import get_data_dir, run_sql, values
from touchline.queries import preparation
from touchline.queries.definitions import build_sql
from touchline.sources.tables import load


@pytest.fixture(scope="module")
def data_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("models")


def get_expected_match_ids(
    query_name: str, data_dir: str, predicate: str = "true"
) -> list[int]:
    return sorted(
        run_sql(f"{build_sql(query_name)} WHERE {predicate}", data_dir)[
            "match_id"
        ].to_pylist()
    )


def assert_prediction_quality(scored_pdf: pd.DataFrame) -> None:
    is_correct = scored_pdf.prediction == scored_pdf.result
    assert is_correct.mean() >= 0.40
    assert is_correct.groupby(scored_pdf.result).mean().mean() >= 0.37
    assert scored_pdf.confidence.between(1 / 3, 1).all()


def test_holdout_fraction_is_consistent_across_leagues_and_seasons(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    for key in ("league_id", "season"):
        stats_df = split_df.groupBy(key).agg(
            count("*").alias("n"), expr("avg(int(subset = 'test')) share")
        )
        fractions = [
            fraction for (fraction,) in values(stats_df.where("n >= 1000"), "share")
        ]
        assert fractions and 0.15 <= min(fractions) <= max(fractions) <= 0.25

"""Tests that approximate aggregates stay within their documented error bounds."""

from collections import defaultdict

import numpy as np
import pytest

from tests.support import get_data_dir, run_sql, values
from touchline.operators.features import ENGINEERED_FEATURES
from touchline.operators.sketches import season_coverage
from touchline.queries import forecasts, matches, preparation
from touchline.queries.definitions import build_sql


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return get_data_dir("sf0.01") if request.param == "supplied" else awkward_dir


def assert_quantiles(estimates: list, groups: dict) -> None:
    assert {tuple(row[:2]): row.n for row in estimates} == {
        key: len(group) for key, group in groups.items()
    }
    for row in estimates:
        group = np.array(groups[tuple(row[:2])])
        for quantile, estimate in zip((0.1, 0.5, 0.9), (row.p10, row.p50, row.p90)):
            assert estimate in group
            assert (group < estimate).sum() <= (quantile + 0.01) * row.n + 1
            assert (group <= estimate).sum() >= (quantile - 0.01) * row.n - 1


def test_confidence_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for row in run_sql("SELECT * FROM scored_fixtures", data_dir).to_pylist():
        if 0 <= row["confidence"] <= 1:
            groups[
                row["model_id"], {0: "1", 1: "2"}.get(row["prediction"], "X")
            ].append(row["confidence"])
    assert_quantiles(
        forecasts.approx_confidence_quantiles(spark, data_dir).collect(), groups
    )


def test_feature_quantiles(spark, data_dir):
    features_by_result = (
        run_sql(build_sql("match_features"), data_dir).to_pandas().groupby("result")
    )
    groups = {
        (name, result): pdf[name]
        for result, pdf in features_by_result
        for name in ENGINEERED_FEATURES
    }
    assert_quantiles(
        preparation.approx_feature_quantiles(spark, data_dir).collect(), groups
    )


def test_season_coverage(spark, data_dir):
    exact = run_sql(
        f"""
        SELECT grouping(season) = 1 AS is_total, coalesce(season, 'all') AS label, count(*) // 2 AS fixtures,
               count(DISTINCT (league_id, team)) AS teams,
               count(DISTINCT (league_id, least(team, opponent), greatest(team, opponent))) AS pairings
        FROM ({build_sql("team_appearances")}) GROUP BY ROLLUP (season) ORDER BY is_total, label
        """,
        data_dir,
    )
    estimated = values(matches.approx_season_coverage(spark, data_dir))
    assert len(estimated) == exact.num_rows
    for actual, expected in zip(
        estimated, (tuple(row.values()) for row in exact.to_pylist())
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_coverage_estimates_are_independent_of_duplicates_order_and_partitioning(spark):
    # Seasons with 1, 2, 4, ... 32,768 pairings exercise every internal representation of the sketch.
    df = spark.range(1, 2**16, numPartitions=1).selectExpr(
        "id % 7 league_id",
        "string(floor(log2(id))) season",
        "1 division",
        "1 matchday",
        "string(id % 2003) home_team",
        "string(-id div 1999) away_team",
    )
    expected = values(season_coverage(df))
    for variant_df in (
        df.union(df).repartition(5),
        df.sortWithinPartitions("home_team"),
        df.repartition(40),
    ):
        assert [row[3:] for row in values(season_coverage(variant_df))] == [
            row[3:] for row in expected
        ]


def test_season_coverage_returns_zero_totals_for_empty_archive(spark, empty_dir):
    assert values(matches.approx_season_coverage(spark, empty_dir)) == [
        (True, "all", 0, 0, 0)
    ]

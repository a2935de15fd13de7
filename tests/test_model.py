"""Tests for the outcome model's pipeline stages, using synthetic features with a known signal."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests.support import assert_same_rows, create_df, values
from touchline.ml.inputs import RangeScaler, TargetEncoder
from touchline.ml.splitting import balanced_sample, stratified_split
from touchline.plans.staging import materialize

INPUT_COLUMNS = ["season", "home_team", "home_pts", "away_pts"]


def make_separable_data(spark, start: int, end: int):
    """Generate matches whose result depends only on points: a lead of five or more wins, otherwise it is a draw."""
    df = spark.range(start, end, numPartitions=2).selectExpr(
        "id match_id",
        "id % 3 league_id",
        "'2020-2021' season",
        "1 division",
        "int(id % 9) matchday",
        "concat('T', id % 7) home_team",
        "concat('T', id % 5) away_team",
        "pmod(hash(id), 30) home_pts",
        "pmod(hash(-id - 1), 30) away_pts",
        "1 home_ranking",
        "2 away_ranking",
    )
    return df.selectExpr(
        "*", "if(abs(home_pts - away_pts) < 5, 2, int(home_pts < away_pts)) result"
    )


def compute_accuracy(scored_df) -> float:
    return scored_df.selectExpr("avg(int(prediction = result))").first()[0]


@pytest.fixture(scope="module")
def unseen(spark):
    return make_separable_data(spark, 5000, 5400)


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = make_separable_data(spark, 0, 1003).select("match_id", "league_id", "result")
    split_df = stratified_split(df, by=["league_id"])
    counts = Counter(values(split_df, "league_id", "result", "fold"))
    for (league, result), total in Counter(values(df, "league_id", "result")).items():
        fold_sizes = [counts[league, result, fold] for fold in range(5)]
        assert counts[league, result, None] == total // 5 == total - sum(fold_sizes)
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert_same_rows(stratified_split(df.repartition(7), by=["league_id"]), split_df)
    assert (
        not stratified_split(df, by=["league_id"], seed=1).exceptAll(split_df).isEmpty()
    )


def test_target_encoder_smooths_means_and_uses_prior_for_rare_categories(spark):
    schema = (
        "league_id long, season string, home_team string, away_team string, result int"
    )
    rows = [
        {
            "league_id": 1,
            "season": "s",
            "home_team": team,
            "away_team": "z",
            "result": result,
        }
        for team, result in zip("aaabbcd", [0, 2, 2, 0, 1, 0, None])
    ]
    encoder = TargetEncoder.fit(create_df(spark, schema, rows[:-1]))
    encoded_df = encoder.transform(
        create_df(spark, schema, [*rows, {**rows[0], "league_id": 2}])
    )
    means = [
        mean
        for *_, mean in values(
            encoded_df.select("league_id", "home_team", "home_team_enc").distinct()
        )
    ]
    assert means == pytest.approx([29 / 24, 11 / 18, 5 / 6, 5 / 6, 5 / 6])


def test_scaler_does_not_clip_and_aligns_columns_to_training_schema(spark):
    train_df = spark.sql(
        "SELECT * FROM VALUES (2, 7, -1, NULL), (4, 7, 3, 5) AS rows(wide, flat, gone, holes)"
    )
    scaler = RangeScaler.fit(train_df, train_df.columns)
    inference_df = spark.sql("SELECT 'x' extra, int(NULL) holes, 9 flat, 6 wide")
    assert values(scaler.transform(inference_df), "inputs") == [
        ([2.0, 2.0, 0.25, 0.0],)
    ]


def test_balanced_sample_preserves_class_proportions_and_weights_classes_equally(spark):
    df = spark.range(20_000).selectExpr(
        "id match_id", "id < 30 small", "if(id = 76, 2, int(id % 4 = 0)) result"
    )
    grouped_sample = balanced_sample(df, 103, by=["small"]).groupBy("small", "result")
    assert values(
        grouped_sample.agg(
            count("*").alias("n"), F.round(F.sum("weight"), 6).alias("weight")
        )
    ) == [
        (False, 0, 76, 34),
        (False, 1, 25, 34),
        (False, 2, 1, 34),
        (True, 0, 22, 15),
        (True, 1, 8, 15),
    ]

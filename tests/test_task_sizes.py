"""Tests that task sizes stay bounded as tables grow, using synthetic leagues."""

from itertools import permutations

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_same_rows, fixture, create_matches_df, values
from tests.test_plans import extract_operators, get_query_plan
from touchline.operators import features
from touchline.plans.limits import MAX_GROUP_ROWS_KEY, TASK_ROWS_KEY


@pytest.fixture(scope="module")
def narrow(spark):
    """Return a session with one shuffle partition and a target of 100 rows per sort task."""
    session = spark.newSession()
    for key, value in {
        MAX_GROUP_ROWS_KEY: 100,
        TASK_ROWS_KEY: 100,
        "spark.sql.shuffle.partitions": 1,
    }.items():
        session.conf.set(key, value)
    return session


def make_leagues(spark, n_seasons: list[int]):
    """Create matches for one four-team league per season count in ``n_seasons``."""
    fixtures = (
        fixture(
            *teams,
            f"{(day + year) % 3}:{league % 2}",
            league_id=league,
            season=f"{year}-{year + 1}",
            matchday=day,
        )
        for league, season_count in enumerate(n_seasons)
        for year in range(2000, 2000 + season_count)
        for day, teams in enumerate(permutations("ABCD", 2))
    )
    return create_matches_df(spark, fixtures)


def max_partition_rows(df) -> int:
    return max(
        values(
            df.select(spark_partition_id().alias("task")).groupBy("task").count(),
            "count",
        )
    )[0]


@pytest.mark.parametrize(
    ("build", "rows_per_match"),
    [(features.match_features, 1), (features.running_table, 2)],
)
def test_partition_size_is_bounded_and_windows_share_one_shuffle(
    spark, narrow, capsys, build, rows_per_match
):
    result = build(make_leagues(narrow, [2] * 100))
    assert extract_operators(get_query_plan(result, capsys)).count("Exchange") == 1
    assert max_partition_rows(result) <= 200 * rows_per_match
    assert_same_rows(result, build(make_leagues(spark, [2] * 100)))


def test_features_are_unchanged_when_league_exceeds_task_row_limit(spark, narrow):
    assert_same_rows(
        *(
            features.match_features(make_leagues(session, [20, 2, 3]))
            for session in (narrow, spark)
        )
    )

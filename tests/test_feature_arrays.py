"""Verify that the large-dataset path produces the same features as the small-dataset path, without repeated sorts."""

import random

import pytest

from tests.support import fixture, create_matches_df
from tests.test_plans import extract_operators, get_query_plan
from tests.test_task_sizes import make_leagues
from touchline.operators.features import match_features
from touchline.plans.limits import MAX_GROUP_ROWS_KEY


def dirty_matches(spark):
    """Generate matches with double bookings, self-matches, malformed scores, inconsistent season labels and null keys."""
    choice = random.Random(0).choice
    seasons = [
        "2013-2014",
        "2014-2015",
        "2019-2020",
        "2019/20",
        "2020-2021",
        "0",
        "3",
        "999999999",
        "n/a",
        "?",
        None,
    ]
    scores = ["0:0", "1:0", "0:1", "2:2", " 4 : 1", "0:999", "x:1", "3", "", None]
    teams = ["A", "a", "B", "É", "", "F", "G", None]
    fixtures = (
        fixture(
            choice(teams),
            choice(teams),
            choice(scores),
            league_id=choice([1, 1, 1, 2, None]),
            season=choice(seasons),
            division=choice([1, 2]),
            matchday=choice(range(-1, 12)),
        )
        for _ in range(3000)
    )
    return create_matches_df(spark, fixtures)


@pytest.mark.parametrize("unplayed_as_tie", [True, False])
def test_features_on_dirty_data_are_independent_of_group_size_limit(
    spark, capsys, unplayed_as_tie
):
    expected_df = match_features(dirty_matches(spark), unplayed_as_tie)
    expected_rows = sorted(expected_df.collect())
    for max_group_rows, n_passes in [(2500, 1), (800, 3)]:
        session = spark.newSession()
        session.conf.set(MAX_GROUP_ROWS_KEY, max_group_rows)
        actual_df = match_features(dirty_matches(session), unplayed_as_tie)
        assert (
            extract_operators(get_query_plan(actual_df, capsys)).count("MapInArrow")
            == n_passes
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert sorted(actual_df.collect()) == expected_rows


def test_large_dataset_plan_has_no_window_or_sort_for_normal_sized_leagues(
    cramped, capsys
):
    operators = extract_operators(
        get_query_plan(match_features(make_leagues(cramped, [2] * 20)), capsys)
    )
    assert not {"Window", "Sort"} & set(operators)

"""Verify features and standings against hand-calculated results for small leagues."""

import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    assert_same_rows,
    fixture,
    create_matches_df,
    create_df,
    values,
)
from touchline.operators import features, head_to_head, standings, streaks
from touchline.operators.features import ENGINEERED_FEATURES
from touchline.plans.staging import materialize
from touchline.sources.tables import load_matches

# Matchday, home team, away team and score, followed by the twelve expected features in order.
TEN_MATCHES = [
    (1, "A", "B", "2:0", 4, 0, 0, 4, 0, 0, 0, 0, 0, 0, 1 / 2, 1 / 2),
    (1, "C", "D", "1:1", 4, 0, 0, 4, 0, 0, 0, 0, 0, 0, 1 / 2, 1 / 2),
    (2, "B", "C", "0:3", 3, 0, -2, 2, 1, 0, -2, 0, 0, 1, 1 / 2, 1 / 2),
    (2, "D", "A", "1:1", 2, 1, 0, 1, 3, 2, 0, 2, 1, 3, 1 / 2, 1 / 2),
    (3, "A", "C", "0:1", 2, 4, 2, 1, 4, 3, 1, 3 / 2, 2, 2, 1 / 2, 1 / 2),
    (3, "B", "D", "2:2", 4, 0, -5, 3, 2, 0, -5 / 2, 0, 0, 1, 1 / 2, 1 / 2),
    (4, "B", "A", None, 4, 1, -5, 2, 4, 1, -5 / 3, 1 / 3, 1 / 3, 4 / 3, 0, 1),
    (4, "D", "C", None, 3, 3, 0, 1, 7, 4, 0, 4 / 3, 1, 7 / 3, 0, 0),
    (5, "C", "B", None, 4, 8, 0, 4, 2, 0, 4 / 3, -5 / 3, 7 / 3, 1 / 3, 1, 0),
    (5, "A", "D", None, 4, 5, 0, 4, 4, 0, 1 / 3, 0, 4 / 3, 1, 0, 0),
]


@pytest.fixture(scope="module")
def ten_matches(spark):
    return create_matches_df(
        spark, (fixture(*row[1:4], matchday=row[0]) for row in TEN_MATCHES)
    )


@pytest.fixture(scope="module")
def awkward_matches(spark, awkward_dir):
    return load_matches(spark, awkward_dir)


@pytest.fixture(scope="module")
def awkward_features(awkward_matches):
    return materialize(features.match_features(awkward_matches))


def test_all_features_for_ten_match_league(ten_matches):
    actual = values(
        features.match_features(ten_matches), *ENGINEERED_FEATURES, by="match_id"
    )
    assert actual == [pytest.approx(row[4:]) for row in TEN_MATCHES]


def test_unplayed_fixtures_earn_no_points_when_not_counted_as_ties(ten_matches):
    features_df = features.match_features(ten_matches, unplayed_as_tie=False).filter(
        "match_id = 9"
    )
    assert values(features_df, *ENGINEERED_FEATURES[:6]) == [(1, 7, 4, 4, 1, -5)]


def test_standings_and_streaks_for_ten_match_league(ten_matches):
    matchday_3_df = standings.matchday_standings(ten_matches).filter("matchday = 3")
    assert values(
        matchday_3_df, "team", *standings.TOTAL_COLUMNS, "last_5", by="ranking"
    ) == [
        ("C", 5, 1, 4, 2, 0, 1, 7, ["W", "W", "T"]),
        ("A", 3, 2, 1, 1, 1, 1, 4, ["L", "T", "W"]),
        ("D", 4, 4, 0, 0, 0, 3, 3, ["T", "T", "T"]),
        ("B", 2, 7, -5, 0, 2, 1, 1, ["T", "L", "L"]),
    ]
    two_point_standings_df = standings.final_standings(ten_matches, win_points=2)
    assert values(two_point_standings_df, "team", "pts", by="ranking") == [
        ("C", 5),
        ("A", 3),
        ("D", 3),
        ("B", 1),
    ]
    streaks_df = streaks.longest_unbeaten_streaks(ten_matches)
    assert values(streaks_df, "team", "streak", by="ranking") == [
        ("C", 3),
        ("D", 3),
        ("A", 2),
        ("B", 1),
    ]


def test_features_rank_by_composite_score_and_standings_by_goal_difference(spark):
    matches_df = create_matches_df(
        spark, [fixture("X", "P", "40:35"), fixture("Y", "Q", "20:14")]
    )
    assert values(features.running_table(matches_df), "team", by="ranking")[:2] == [
        ("X",),
        ("Y",),
    ]
    assert values(standings.final_standings(matches_df), "team", by="ranking")[:2] == [
        ("Y",),
        ("X",),
    ]


def test_unplayed_fixture_counts_toward_form_window_size(spark):
    scores = ["9:0", "1:0", "1:0", None, "1:0", "1:0", "0:5"]
    matches_df = create_matches_df(
        spark, (fixture(score=score, matchday=day) for day, score in enumerate(scores))
    )
    latest_form_df = features.recent_form(matches_df).filter(
        "match_id = 7 AND side = 'home'"
    )
    assert values(latest_form_df, "n_played", "goal_form", "points_form") == [
        (4, 1.0, 3.0)
    ]


def test_head_to_head_lookback_covers_five_seasons_across_divisions(spark):
    matches_df = create_matches_df(
        spark,
        [
            fixture("A", "B", season="2014-2015"),
            fixture("B", "A", season="2019/20", division=2),
            fixture("A", "C", season="2014-2015"),
            fixture("A", "C", season="2020-2021"),
        ],
    )
    ratios = values(
        head_to_head.head_to_head_ratios(matches_df),
        *head_to_head.RATIO_COLUMNS,
        by="match_id"
    )
    assert ratios == [(None, None), (0.0, 1.0), (None, None), (None, None)]


def test_scores_do_not_leak_into_same_or_earlier_matchday_features(ten_matches):
    modified_df = ten_matches.withColumn(
        "score", when(col("matchday") >= 3, "0:9").otherwise(col("score"))
    )
    actual = values(
        features.match_features(modified_df), *ENGINEERED_FEATURES, by="match_id"
    )
    unchanged = [
        row == pytest.approx(expected[4:]) for row, expected in zip(actual, TEN_MATCHES)
    ]
    assert unchanged == [row[0] <= 3 for row in TEN_MATCHES]


@pytest.mark.parametrize("seasons", [["2019-2020"], ["n/a", "2020-2021"]])
def test_features_for_selected_seasons_match_full_build(
    awkward_matches, awkward_features, seasons
):
    expected_df = awkward_features.filter(col("season").isin(seasons))
    assert_same_rows(
        features.build_features_for_seasons(awkward_matches.repartition(5), seasons),
        expected_df,
    )


def test_features_for_selected_league_years_match_full_build(
    spark, awkward_matches, awkward_features
):
    league_years_df = create_df(
        spark,
        "league_id long, season_start int",
        [{"league_id": 1, "season_start": 2019}, {"league_id": 2}],
    )
    expected_df = awkward_features.filter(
        "league_id = 1 AND season_start = 2019 OR league_id = 2 AND season_start IS NULL"
    )
    assert_same_rows(
        features.build_features_for_league_years(awkward_matches, league_years_df),
        expected_df,
    )

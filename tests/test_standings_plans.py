"""Query plan tests for publishing matchday standings, using synthetic leagues."""

from tests.test_plans import extract_operators, get_query_plan
from tests.test_task_sizes import make_leagues
from touchline.keys import MATCHDAY_KEY
from touchline.operators.standings import matchday_standings


def test_large_standings_are_sorted_without_extra_shuffle(spark, cramped, capsys):
    actual_df, expected_df = (
        matchday_standings(make_leagues(session, [3] * 20)).orderBy(
            *MATCHDAY_KEY, "ranking"
        )
        for session in (cramped, spark)
    )
    assert extract_operators(get_query_plan(actual_df, capsys)).count("Exchange") == 1
    assert actual_df.collect() == expected_df.collect()

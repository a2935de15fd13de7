"""Query plan tests for title races, using synthetic leagues."""

from tests.test_plans import extract_operators, get_query_plan
from tests.test_task_sizes import make_leagues
from touchline.operators.title_races import title_races


def test_title_races_use_one_shuffle(spark, capsys):
    assert (
        extract_operators(
            get_query_plan(title_races(make_leagues(spark, [2, 3])), capsys)
        ).count("Exchange")
        == 1
    )

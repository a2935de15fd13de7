"""Query plan tests for looking up the seasons a forecast depends on, using synthetic leagues."""

from tests.support import values
from tests.test_plans import get_query_plan
from tests.test_task_sizes import make_leagues
from touchline.operators.features import build_features_for_seasons
from touchline.sources.tables import publish


def test_season_label_parsing_does_not_scan_archive(spark, folder, capsys, monkeypatch):
    matches_df = publish(make_leagues(spark, [8]), folder, "all_fixtures")
    plans = []
    take = type(matches_df).take
    monkeypatch.setattr(
        type(matches_df),
        "take",
        lambda df, n: plans.append(get_query_plan(df, capsys)) or take(df, n),
    )
    features_df = build_features_for_seasons(matches_df, ["2007-2008"])
    (lookup_plan,) = plans
    assert (
        "regexp_extract" in lookup_plan
        and "Aggregate" not in lookup_plan
        and "all_fixtures" not in lookup_plan
    )
    assert values(features_df, "season") == [("2007-2008",)] * 12

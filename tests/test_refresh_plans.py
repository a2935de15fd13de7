"""Tests that feature rebuilds avoid recomputing their input, using synthetic leagues."""

from tests.support import assert_same_rows
from tests.test_task_sizes import make_leagues
from touchline.operators.features import build_features_for_league_years, match_features


def test_updated_matches_are_computed_once(spark, cramped):
    matches_df = make_leagues(cramped, [3] * 20)
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    stale_keys_df = cramped.range(20).selectExpr("id league_id", "2002 season_start")
    rebuilt_df = build_features_for_league_years(
        matches_df.mapInArrow(count_rows, matches_df.schema), stale_keys_df
    )
    assert_same_rows(
        rebuilt_df,
        match_features(make_leagues(spark, [3] * 20)).filter("season_start = 2002"),
    )
    assert row_counter.value == matches_df.count()

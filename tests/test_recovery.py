"""Tests that jobs using row numbering, random sampling or iteration stay deterministic after shuffle output loss."""

from tests.support import assert_same_rows, losing_shuffles
from touchline.queries import forecasts, league, matches, preparation

JOBS = [
    league.elo_ratings,
    matches.division_groups,
    preparation.stratified_split,
    forecasts.season_finish_odds,
    forecasts.upsert_predictions,
]


def test_results_are_unchanged_after_shuffle_output_loss(spark, supplied_dir):
    with losing_shuffles(spark):
        recovered_tables = [job(spark, supplied_dir).toArrow() for job in JOBS]
    for job, actual in zip(JOBS, recovered_tables):
        assert_same_rows(actual, job(spark, supplied_dir))

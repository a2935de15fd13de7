"""Tests that corpus jobs return the same rows when shuffle output is lost during execution."""

import corpus_pipeline
from tests.support import assert_same_rows, losing_shuffles
from touchline.llm import queries

JOBS = [
    corpus_pipeline.run,
    queries.license_scan,
    queries.toxicity_scores,
    queries.repeated_substrings,
    queries.warc_round_trip,
]


def test_results_are_unchanged_after_shuffle_loss(spark, scattered, supplied_dir):
    with losing_shuffles(scattered):
        recovered_tables = [job(scattered, supplied_dir).toArrow() for job in JOBS]
    for job, table in zip(JOBS, recovered_tables):
        assert_same_rows(table, job(spark, supplied_dir))

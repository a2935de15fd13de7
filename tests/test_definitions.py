"""Verify that every exact query matches its reference SQL."""

from functools import partial

import pytest

from tests.support import assert_same_rows, run_concurrently, run_sql
from touchline.queries.catalog import all_queries
from touchline.queries.definitions import build_sql, has_sql_definition

QUERIES_WITH_REFERENCE_SQL = [
    name for name in all_queries() if has_sql_definition(name)
]

# Exact queries with a fallback path for groups too large for a single task.
SKEW_AWARE_QUERIES = [
    "match_features",
    "head_to_head_ratios",
    "matchday_standings",
    "recent_form",
    "running_table",
    "schedule_audit",
    "select_requested_fixtures",
    "stream_team_form",
    "table_before_kickoff",
    "unbeaten_streaks",
]

CASES = [
    *(("oversized", name) for name in SKEW_AWARE_QUERIES),
    *(
        (tables, name)
        for tables in ("supplied", "awkward", "empty")
        for name in QUERIES_WITH_REFERENCE_SQL
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, cramped, supplied_dir, awkward_dir, empty_dir):
    scenarios = {
        "supplied": (spark, supplied_dir),
        "awkward": (spark, awkward_dir),
        "oversized": (cramped, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run_case(tables: str, name: str):
        session, data_dir = scenarios[tables]
        return all_queries()[name](session, data_dir).toArrow(), run_sql(
            build_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    return run_concurrently(
        {
            (case["tables"], case["name"]): partial(run_case, **case)
            for case in selected_cases
        }
    )


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference_sql(results, tables, name):
    assert_same_rows(*results[tables, name].result())

"""Tests that results grids are built in the partitions holding their results, using synthetic leagues."""

from tests.support import assert_same_rows, fixture, create_matches_df
from tests.test_plans import extract_operators, get_query_plan
from touchline.operators.cross_tables import cross_result_cells


def test_small_grid_path_avoids_outer_join_and_matches_large_grid_path(
    spark, cramped, capsys
):
    large_division = [fixture(f"T{i}", f"T{i + 1}", f"{i % 3}:1") for i in range(12)]
    fixtures = [
        *large_division,
        fixture(division=2),
        fixture(score="0:4", division=2),
        fixture("C", "C", division=2),
    ]
    cells_df = cross_result_cells(create_matches_df(spark, fixtures))
    plan = get_query_plan(cells_df, capsys)
    assert "LeftOuter" not in plan and extract_operators(plan).count("Exchange") == 1
    assert cells_df.count() == 13 * 13 + 2 * 2
    assert_same_rows(cells_df, cross_result_cells(create_matches_df(cramped, fixtures)))

"""Tests ratings against sequential and dense-matrix references, for both single-task and oversized leagues."""

from collections import Counter, defaultdict
from functools import partial
from itertools import product

import numpy as np
import pytest

from tests.support import fixture, run_concurrently, create_matches_df, run_sql, values
from touchline.operators.elo import elo_ratings
from touchline.operators.strengths import team_strengths
from touchline.queries.definitions import build_sql
from touchline.sources.tables import load_matches

EXECUTION_PATHS = ["ordinary", "oversized"]


@pytest.fixture(scope="module")
def meetings(awkward_dir) -> list[dict]:
    played_matches = run_sql(build_sql("played_matches"), awkward_dir).to_pylist()
    return [row for row in played_matches if row["home_team"] != row["away_team"]]


@pytest.fixture(scope="module")
def rated(spark, cramped, awkward_dir):
    def compute_ratings(operator, execution_path: str) -> dict:
        matches_df = load_matches(
            cramped if execution_path == "oversized" else spark, awkward_dir
        )
        return {
            (row.league_id, row.team): row for row in operator(matches_df).collect()
        }

    return run_concurrently(
        {
            case: partial(compute_ratings, *case)
            for case in product([elo_ratings, team_strengths], EXECUTION_PATHS)
        }
    )


def get_team_keys(match: dict) -> tuple[tuple, tuple]:
    return (match["league_id"], match["home_team"]), (
        match["league_id"],
        match["away_team"],
    )


@pytest.mark.parametrize("route", EXECUTION_PATHS)
def test_elo_matches_sequential_reference(rated, meetings, route):
    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    dated_matches = [match for match in meetings if match["repaired_date"]]
    for match in sorted(
        dated_matches, key=lambda match: (match["repaired_date"], match["match_id"])
    ):
        home, away = get_team_keys(match)
        delta = 20 * (
            [1, 0, 0.5][match["result"]]
            - 1 / (1 + 10 ** ((ratings[away] - ratings[home]) / 400))
        )
        ratings[home] += delta
        ratings[away] -= delta
        game_counts.update([home, away])

    actual = rated[elo_ratings, route].result()
    assert {team: row.games for team, row in actual.items()} == game_counts
    assert {team: row.rating for team, row in actual.items()} == pytest.approx(
        dict(ratings), rel=1e-12
    )


@pytest.mark.parametrize("route", EXECUTION_PATHS)
def test_team_strengths_match_dense_colley_solution(rated, meetings, route):
    teams = sorted({team for match in meetings for team in get_team_keys(match)})
    colley_matrix = 2 * np.eye(len(teams))
    rhs = np.ones(len(teams))
    for match in meetings:
        team_indices = [teams.index(team) for team in get_team_keys(match)]
        colley_matrix[np.ix_(team_indices, team_indices)] += [[1, -1], [-1, 1]]
        rhs[team_indices] += np.array([0.5, -0.5]) * [1, -1, 0][match["result"]]

    actual = rated[team_strengths, route].result()
    assert sorted(actual) == teams
    assert [actual[team].rating for team in teams] == pytest.approx(
        np.linalg.solve(colley_matrix, rhs), abs=1e-6
    )
    assert [actual[team].games + 2 for team in teams] == list(colley_matrix.diagonal())
    assert [
        1 + (actual[team].wins - actual[team].losses) / 2 for team in teams
    ] == list(rhs)


def test_ratings_for_one_win_and_one_draw(spark):
    matches_df = create_matches_df(
        spark, [fixture(), fixture(score="1:1", league_id=2), fixture("C", "C")]
    )
    assert values(elo_ratings(matches_df), "rating") == [
        (1490,),
        (1500,),
        (1500,),
        (1510,),
    ]
    strengths = [rating for (rating,) in values(team_strengths(matches_df), "rating")]
    assert strengths == pytest.approx([0.375, 0.5, 0.5, 0.625])

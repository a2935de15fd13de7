"""Vectorized fixture history features for bounded-size partitions that contain complete groups.

Chained windows sort and copy every row once per step. Here each task sorts its rows once and takes differences of
cumulative sums. The results match the window-based implementation in :mod:`touchline.operators.features`.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from touchline.functions.scores import AWAY_WIN, HOME_WIN, TIE_POINTS, WIN_POINTS
from touchline.operators.head_to_head import HISTORY_YEARS, RATIO_COLUMNS
from touchline.operators.standings import FORM_LENGTH, RANKING_WEIGHTS

_FIXTURE_SORT_KEYS = [
    (name, "ascending")
    for name in ("league_id", "season_start", "division", "matchday", "match_id")
]
_RATIO_COLUMNS_DDL = ", ".join(f"{name} double" for name in RATIO_COLUMNS)
_TEAM_STATE_TYPE = (
    "struct<ranking: int, pts: long, gd: long, goal_form: double, points_form: double>"
)
_STATE_COLUMNS_DDL = f"n_teams long, home {_TEAM_STATE_TYPE}, away {_TEAM_STATE_TYPE}"


def with_ratios(fixtures: DataFrame) -> DataFrame:
    """Add the head-to-head ratios to typed fixtures that are partitioned by pair of teams."""
    return _map_partitions_in_arrow(fixtures, _RATIO_COLUMNS_DDL, _add_ratios)


def with_states(fixtures: DataFrame, unplayed_as_tie: bool) -> DataFrame:
    """Add ``n_teams`` and the pre-match ``home`` and ``away`` states to typed fixtures partitioned by league table."""
    return _map_partitions_in_arrow(
        fixtures,
        _STATE_COLUMNS_DDL,
        partial(_add_states, unplayed_as_tie=unplayed_as_tie),
    )


def with_ratios_and_states(fixtures: DataFrame, unplayed_as_tie: bool) -> DataFrame:
    """Add head-to-head ratios and team states in one pass over typed fixtures that are partitioned by league."""
    added_ddl = f"{_RATIO_COLUMNS_DDL}, {_STATE_COLUMNS_DDL}"
    return _map_partitions_in_arrow(
        fixtures,
        added_ddl,
        lambda rows: _add_states(_add_ratios(rows), unplayed_as_tie),
    )


def _map_partitions_in_arrow(
    fixtures: DataFrame, added_ddl: str, transform: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := [batch for batch in batches if batch.num_rows]:
            rows = pa.Table.from_batches(buffered_batches).combine_chunks()
            buffered_batches.clear()
            rows = rows.take(
                pc.sort_indices(rows, _FIXTURE_SORT_KEYS, null_placement="at_start")
            )
            yield from transform(rows).to_batches(10_000)

    return fixtures.mapInArrow(
        process_partition, f"{fixtures.schema.toNullable().toDDL()}, {added_ddl}"
    )


def _factorize(*columns: pa.ChunkedArray | np.ndarray) -> np.ndarray:
    """Encode each distinct combination of values as a zero-based integer. Null is encoded as a regular value."""

    def encode(values: pa.ChunkedArray | np.ndarray) -> np.ndarray:
        values = (
            pa.array(values)
            if isinstance(values, np.ndarray)
            else values.combine_chunks()
        )
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    codes = encode(columns[0])
    for column in map(encode, columns[1:]):
        codes = encode(codes * (column.max() + 1) + column)
    return codes


def _encode_teams(rows: pa.Table) -> np.ndarray:
    """Return integer codes for the home teams and the away teams, using a shared encoding."""
    return _factorize(
        pa.chunked_array(rows["home_team"].chunks + rows["away_team"].chunks)
    ).reshape(2, -1)


def _exclusive_prefix_sums(values: np.ndarray, start_indices: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[start_indices[i]:i]`` for each index ``i``."""
    sums = np.cumsum(values, dtype=np.int64) - values
    return sums - sums[start_indices]


def _first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each element's code."""
    first_indices = np.full(codes.max() + 1, len(codes))
    np.minimum.at(first_indices, codes, np.arange(len(codes)))
    return first_indices[codes]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _dense_ranks(groups: np.ndarray, scores: np.ndarray) -> np.ndarray:
    order = np.lexsort((-scores, groups))
    change_counts = np.cumsum(np.diff(scores[order], prepend=0) != 0, dtype=np.int32)
    return (
        change_counts - change_counts[_first_occurrence_indices(groups[order])] + 1
    )[_invert_permutation(order)]


def _add_ratios(rows: pa.Table) -> pa.Table:
    (home, away), result = _encode_teams(rows), rows["result"].fill_null(-1).to_numpy()
    team_a = np.minimum(home, away)
    team_b = np.maximum(home, away)
    year = rows["season_start"]
    has_year = year.is_valid().to_numpy()
    pair_year = (
        _factorize(rows["league_id"], has_year, team_a, team_b) << 32
    ) + year.fill_null(0).to_numpy()
    order = np.lexsort((rows["matchday"].to_numpy(), pair_year))
    start_idx = np.searchsorted(pair_year[order], pair_year[order] - HISTORY_YEARS)
    inverse = _invert_permutation(order)
    n_meetings = (inverse - start_idx[inverse]) * has_year
    winner = np.select([result == HOME_WIN, result == AWAY_WIN], [home, away], -1)
    a_wins, b_wins = (
        _exclusive_prefix_sums((winner == team)[order], start_idx)[inverse]
        for team in (team_a, team_b)
    )
    for name, team in zip(RATIO_COLUMNS, (home, away)):
        ratio = np.where(team == team_a, a_wins, b_wins) / np.maximum(n_meetings, 1)
        rows = rows.append_column(name, pa.array(ratio, mask=n_meetings == 0))
    return rows


def _add_states(rows: pa.Table, unplayed_as_tie: bool) -> pa.Table:
    table = _factorize(rows["league_id"], rows["season_start"], rows["division"])
    season = _factorize(table, rows["season"])
    matchday = _factorize(table, rows["matchday"])
    # Appearance 2n is the home side of fixture n and 2n + 1 its away side. Appearances are then sorted by team.
    team = _factorize(table.repeat(2), _encode_teams(rows).T.ravel())
    order = np.argsort(team, kind="stable")
    team = team[order]
    fixture_idx = order // 2
    row_idx = np.arange(len(order))
    team_start_idx = _first_occurrence_indices(team)
    goals = [rows["home_goals"], rows["away_goals"]]
    is_played = pc.and_(*(side.is_valid() for side in goals)).to_numpy()[fixture_idx]
    goals_for = np.column_stack(
        [side.fill_null(0).to_numpy() for side in goals]
    ).ravel()

    is_counted = is_played | unplayed_as_tie
    is_ranked = is_played | (not unplayed_as_tie)
    margin = goals_for[order] - goals_for[order ^ 1]
    points = np.select(
        [~is_played | (margin == 0), margin > 0], [TIE_POINTS, WIN_POINTS], 0
    )
    match_stats = {
        "pts": points * is_counted,
        "gd": margin * is_counted,
        "gf": goals_for[order] * is_counted,
    }
    totals = {
        name: _exclusive_prefix_sums(values, team_start_idx) + values
        for name, values in match_stats.items()
    }
    ranking_score = sum(
        totals[name] * weight for name, weight in RANKING_WEIGHTS.items()
    )
    ranking = _dense_ranks(
        matchday[fixture_idx],
        np.where(is_ranked, ranking_score, ranking_score.min() - 1),
    )
    form_start_idx = np.maximum(team_start_idx, row_idx - FORM_LENGTH)
    n_played = _exclusive_prefix_sums(is_played, form_start_idx)
    form = {"goal_form": margin, "points_form": points}
    form = {
        name: _exclusive_prefix_sums(values * is_played, form_start_idx)
        for name, values in form.items()
    }

    team_season = _factorize(team, season[fixture_idx])
    n_teams = np.bincount(
        season[fixture_idx[_first_occurrence_indices(team_season) == row_idx]]
    )
    rows = rows.append_column("n_teams", pa.array(n_teams[season]))
    # If a team has several fixtures on one matchday, all of them use its state from before the first.
    first_indices = _first_occurrence_indices(
        _factorize(team_season, matchday[fixture_idx])
    )[_invert_permutation(order)]
    for side, first_idx in zip(("home", "away"), first_indices.reshape(-1, 2).T):
        prev_idx, is_first_match, n = (
            first_idx - 1,
            first_idx == team_start_idx[first_idx],
            n_played[first_idx],
        )
        is_unranked = is_first_match | ~is_ranked[prev_idx]
        state = {
            "ranking": pa.array(ranking[prev_idx], mask=is_unranked),
            "pts": pa.array(totals["pts"][prev_idx], mask=is_first_match),
            "gd": pa.array(totals["gd"][prev_idx], mask=is_unranked),
            **{
                name: pa.array(sums[first_idx] / np.maximum(n, 1), mask=n == 0)
                for name, sums in form.items()
            },
        }
        rows = rows.append_column(
            side, pa.StructArray.from_arrays(list(state.values()), list(state))
        )
    return rows

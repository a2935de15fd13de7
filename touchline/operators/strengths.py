"""All-time team ratings adjusted for opponent strength (Colley, 2002).

Each league is one sparse linear system: ``(2 + games) * rating`` equals ``1 + (wins - losses) / 2`` plus
the opponent's rating in each match. Matches are first aggregated to one row per team and opponent, and
the system is solved with the conjugate gradient method: in a single task for a typical league, and with
distributed joins and aggregations for a league with too many pairings.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from touchline.keys import TEAM_KEY
from touchline.operators.cleaning import explode_appearances, filter_played_matches
from touchline.plans.relational import union_all
from touchline.plans.staging import materialize, release
from touchline.plans.windows import hot_groups

_MEAN_RATING = 0.5
# Every matrix row sums to 2, so the error in any rating is at most half the largest residual.
_MAX_RESIDUAL = 1e-6


def team_strengths(matches: DataFrame) -> DataFrame:
    """Compute ``games``, ``wins``, ``losses`` and ``rating`` for every team. Each league's mean rating is 0.5."""
    pairings = materialize(
        explode_appearances(
            filter_played_matches(matches).filter(col("home_team") != col("away_team"))
        )
        .groupBy(*TEAM_KEY, "opponent")
        .agg(
            count("*").alias("games"),
            count_if(col("margin") > 0).alias("wins"),
            count_if(col("margin") < 0).alias("losses"),
        )
    )
    hot_leagues = hot_groups(pairings, ["league_id"])
    if hot_leagues is None:
        return _solve_in_tasks(pairings)
    regular_ratings = _solve_in_tasks(
        pairings.join(hot_leagues, "league_id", "left_anti")
    )
    return regular_ratings.unionByName(
        _solve_with_joins(
            materialize(pairings.join(hot_leagues, "league_id", "left_semi"))
        )
    )


def _solve_in_tasks(pairings: DataFrame) -> DataFrame:
    schema = "league_id bigint, team string, games bigint, wins bigint, losses bigint, rating double"
    return pairings.groupBy("league_id").applyInArrow(_solve_league, schema)


def _solve_league(pairings: pa.Table) -> pa.Table:
    count_cols = ["games", "wins", "losses"]
    teams = pairings.group_by(TEAM_KEY).aggregate(
        [(name, "sum") for name in count_cols]
    )
    teams = teams.rename_columns({f"{name}_sum": name for name in count_cols})
    games, wins, losses = (teams[name].to_numpy() for name in count_cols)
    team_idx, opponent_idx = (
        pc.index_in(pairings[name], teams["team"]).to_numpy()
        for name in ("team", "opponent")
    )
    pairing_games = pairings["games"].to_numpy()
    diagonal = games + 2

    rating = np.full(len(teams), _MEAN_RATING)
    residual = (wins - losses) / 2
    direction, rho = np.zeros(len(teams)), 1.0
    while np.abs(residual).max() > _MAX_RESIDUAL:
        previous_rho = rho
        rho = (residual * residual / diagonal).sum()
        direction = residual / diagonal + rho / previous_rho * direction
        matvec = diagonal * direction - np.bincount(
            team_idx, pairing_games * direction[opponent_idx]
        )
        step_size = rho / (direction * matvec).sum()
        rating = rating + step_size * direction
        residual = residual - step_size * matvec
    return teams.append_column("rating", pa.array(rating))


def _solve_with_joins(pairings: DataFrame) -> DataFrame:
    """Run a distributed version of :func:`_solve_league` on all leagues, iterating each until it converges."""
    residual = col("residual")
    direction = col("direction")
    matvec = col("image")
    diagonal = col("games") + 2
    initial_values = {
        "rating": lit(_MEAN_RATING),
        "residual": (col("wins") - col("losses")) / 2,
        "direction": lit(0.0),
        "previous": lit(1.0),
    }
    teams = pairings.groupBy(*TEAM_KEY).agg(
        *(F.sum(name).alias(name) for name in ("games", "wins", "losses"))
    )
    state = materialize(teams.withColumns(initial_values))
    converged = []
    while not state.isEmpty():
        unconverged = (
            state.groupBy("league_id")
            .agg(
                F.sum(residual * residual / diagonal).alias("energy"),
                F.max(F.abs(residual)).alias("worst"),
            )
            .filter(col("worst") > _MAX_RESIDUAL)
        )
        converged.append(
            materialize(
                state.join(unconverged, "league_id", "left_anti").select(
                    *teams.columns, "rating"
                )
            )
        )
        next_direction = (
            residual / diagonal + col("energy") / col("previous") * direction
        )
        active_state = state.join(unconverged, "league_id").withColumn(
            "direction", next_direction
        )
        opponents = active_state.select(
            "league_id", col("team").alias("opponent"), "direction"
        )
        off_diagonal_sums = (
            pairings.join(opponents, ["league_id", "opponent"])
            .groupBy(*TEAM_KEY)
            .agg(F.sum(col("games") * direction).alias("pull"))
        )
        active_state = materialize(
            active_state.join(off_diagonal_sums, TEAM_KEY).withColumn(
                "image", diagonal * direction - col("pull")
            )
        )
        step_sizes = active_state.groupBy("league_id").agg(
            (F.max("energy") / F.sum(direction * matvec)).alias("step")
        )
        updated_values = {
            "rating": col("rating") + col("step") * direction,
            "residual": residual - col("step") * matvec,
            "previous": col("energy"),
        }
        previous_state = state
        state = materialize(
            active_state.join(step_sizes, "league_id")
            .withColumns(updated_values)
            .select(*state.columns)
        )
        release(previous_state, active_state)
    return union_all(converged)

"""Estimate each team's final position probabilities by Monte Carlo simulation of the rest of the season."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    posexplode,
    row_number,
    when,
)

from touchline.defaults import CURRENT_SEASON, SEED
from touchline.functions.scores import RESULT_SYMBOLS, TIE_POINTS, WIN_POINTS
from touchline.keys import FIXTURE_KEY
from touchline.operators.cleaning import (
    explode_appearances,
    home_or_away_expr,
    select_keyed_rows,
    with_results,
)
from touchline.plans.relational import repartition_by_keys
from touchline.plans.staging import materialize

_DIVISION_KEY = ["league_id", "division"]
_PROBABILITY_COLUMNS = ["p_home", "p_away", "p_draw"]
_SIMULATIONS_PER_BATCH = 5_000


def finish_odds(
    matches: DataFrame,
    predictions: DataFrame,
    season: str = CURRENT_SEASON,
    n_batches: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Return the ``probability`` of each ``final_position`` for each team, and the team's exact ``expected_pts``.

    For an unplayed fixture, the outcome in its latest stored prediction gets that prediction's confidence as its
    probability, and the other two outcomes split the remainder equally. Without a valid prediction, all three are
    equally likely. Simulated fixtures add points but no goals.
    Each batch of 5,000 simulations of a division is a separate group. Four batches give a standard error below 0.004.
    """
    fixtures = materialize(_get_fixture_probabilities(matches, predictions, season))
    unplayed = fixtures.filter(isnull("result")).groupBy(
        *_DIVISION_KEY, "home_team", "away_team", *_PROBABILITY_COLUMNS
    )
    batch_key = [*_DIVISION_KEY, "batch"]
    grouped_teams, grouped_fixtures = (
        repartition_by_keys(
            df.withColumn("batch", explode(lit(list(range(n_batches))))), batch_key
        ).groupBy(*batch_key)
        for df in (
            materialize(_summarize_teams(fixtures)),
            unplayed.agg(F.sum("copies").alias("copies")),
        )
    )

    def simulate_batch(standings: pa.Table, remaining_fixtures: pa.Table) -> pa.Table:
        standings = standings.sort_by("tie_break")
        counts = _simulate_position_counts(
            standings,
            remaining_fixtures,
            np.random.default_rng([seed, standings["batch"][0].as_py()]),
        )
        return standings.select([*_DIVISION_KEY, "team", "expected_pts"]).append_column(
            "counts", pa.array(list(counts))
        )

    schema = f"{fixtures.select(*_DIVISION_KEY).schema.toDDL()}, team string, expected_pts double, counts array<long>"
    return (
        grouped_teams.cogroup(grouped_fixtures)
        .applyInArrow(simulate_batch, schema)
        .select("*", posexplode("counts").alias("place", "count"))
        .groupBy(*_DIVISION_KEY, "team", (col("place") + 1).alias("final_position"))
        .agg(
            (F.sum("count") / (n_batches * _SIMULATIONS_PER_BATCH)).alias(
                "probability"
            ),
            F.max("expected_pts").alias("expected_pts"),
        )
    )


def _get_fixture_probabilities(
    matches: DataFrame, predictions: DataFrame, season: str
) -> DataFrame:
    """Return the season's deduplicated fixtures with their row count (``copies``) and outcome probabilities."""
    in_season = col("season") == season
    deduplicated = (
        select_keyed_rows(matches.filter(in_season))
        .groupBy(*FIXTURE_KEY, "score")
        .agg(count("*").alias("copies"))
    )
    latest_exprs = (
        max_by(name, "prediction_id").alias(name) for name in ("pred", "confidence")
    )
    latest_predictions = (
        select_keyed_rows(predictions.filter(in_season))
        .groupBy(*FIXTURE_KEY)
        .agg(*latest_exprs)
    )
    pred = col("pred")
    confidence = col("confidence")
    is_valid = pred.isin(*RESULT_SYMBOLS) & confidence.between(0, 1)
    probabilities = {
        name: when(is_valid & (pred == symbol), confidence)
        .when(is_valid, (1 - confidence) / 2)
        .otherwise(1 / 3)
        for name, symbol in zip(_PROBABILITY_COLUMNS, RESULT_SYMBOLS)
    }
    return (
        with_results(deduplicated)
        .join(latest_predictions, FIXTURE_KEY, "left")
        .withColumns(probabilities)
    )


def _summarize_teams(fixtures: DataFrame) -> DataFrame:
    """Compute each team's current points, expected final points and tie-break rank."""
    expected_unplayed_points = WIN_POINTS * home_or_away_expr(
        "p_home", "p_away"
    ) + TIE_POINTS * col("p_draw")
    # Cast to decimal so the sum does not depend on row order.
    expected_points = coalesce("points", expected_unplayed_points).cast(
        "decimal(17, 16)"
    )
    metrics = {
        "pts": col("points"),
        "gd": col("margin"),
        "gf": when(col("played"), col("gf")),
    }
    totals = (
        F.sum(coalesce(value, lit(0)) * col("copies")).alias(name)
        for name, value in metrics.items()
    )
    tie_break_window = Window.partitionBy(*_DIVISION_KEY).orderBy(
        desc("gd"), desc("gf"), "team"
    )
    return (
        explode_appearances(fixtures)
        .groupBy(*_DIVISION_KEY, "team")
        .agg(
            *totals,
            F.sum(expected_points * col("copies")).cast("double").alias("expected_pts"),
        )
        .withColumn("tie_break", row_number().over(tie_break_window))
    )


def _simulate_position_counts(
    teams: pa.Table, fixtures: pa.Table, rng: np.random.Generator
) -> np.ndarray:
    """Run one batch of simulations and count how often each team finishes in each position."""
    fixtures = fixtures.sort_by(
        [
            (name, "ascending")
            for name in ("home_team", "away_team", *_PROBABILITY_COLUMNS)
        ]
    )
    home_indices, away_indices = (
        pc.index_in(fixtures[side], teams["team"]).to_pylist()
        for side in ("home_team", "away_team")
    )
    points = np.repeat(teams["pts"].to_numpy()[:, None], _SIMULATIONS_PER_BATCH, axis=1)
    for home_idx, away_idx, copies, *probabilities in zip(
        home_indices,
        away_indices,
        *fixtures.select(["copies", *_PROBABILITY_COLUMNS]).to_pydict().values(),
    ):
        home_wins, away_wins, draws = rng.multinomial(
            copies, probabilities, _SIMULATIONS_PER_BATCH
        ).T
        points[home_idx] += WIN_POINTS * home_wins + TIE_POINTS * draws
        points[away_idx] += WIN_POINTS * away_wins + TIE_POINTS * draws
    teams_by_position = np.argsort(-points, axis=0, kind="stable")
    return np.column_stack(
        [
            np.bincount(team_indices, minlength=len(teams))
            for team_indices in teams_by_position
        ]
    )

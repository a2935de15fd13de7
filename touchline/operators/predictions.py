"""Build prediction records and derive reports from stored predictions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    desc,
    lit,
    max_by,
    row_number,
    when,
)

from touchline.defaults import CURRENT_SEASON
from touchline.functions.scores import (
    RESULT_SYMBOLS,
    TIE_POINTS,
    WIN_POINTS,
    result_symbol,
)
from touchline.keys import FIXTURE_KEY, MATCHDAY_KEY
from touchline.operators.cleaning import (
    explode_appearances,
    home_or_away_expr,
    select_keyed_rows,
    filter_played_matches,
    with_results,
)
from touchline.operators.standings import standings_sort_order
from touchline.plans.relational import first_per_group
from touchline.sources.schemas import PREDICTIONS_SCHEMA, require_columns


def build_prediction_records(scored: DataFrame, order_column: str) -> DataFrame:
    """Build one prediction record per fixture key from the scored row with the highest ``order_column`` value."""
    require_columns(
        scored,
        [order_column, *FIXTURE_KEY, "match_date", "score", "prediction", "confidence"],
    )
    formatted_columns = {
        "match_date": date_format("match_date", "MM-dd-yyyy"),
        "match_time": lit(None).cast("string"),
        "pred": result_symbol(col("prediction")),
    }
    latest = first_per_group(
        select_keyed_rows(scored), FIXTURE_KEY, [desc(order_column)]
    )
    return latest.withColumns(formatted_columns).select(*PREDICTIONS_SCHEMA.names)


def get_latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the most recently written ``pred`` for each fixture key."""
    return (
        select_keyed_rows(predictions)
        .groupBy(*FIXTURE_KEY)
        .agg(max_by("pred", "prediction_id").alias("pred"))
    )


def projected_standings(
    matches: DataFrame, predictions: DataFrame, season: str = CURRENT_SEASON
) -> DataFrame:
    """Project a season's final standings, assuming every unplayed fixture ends as predicted.

    ``n_open`` counts a team's unplayed fixtures that have no valid prediction.
    """
    in_season = col("season") == season
    # Aggregate duplicate fixtures into one row with a count to avoid skew in the join.
    deduplicated = (
        select_keyed_rows(matches.filter(in_season))
        .groupBy(*FIXTURE_KEY, "score")
        .agg(count("*").alias("copies"))
    )
    fixtures = with_results(deduplicated).join(
        get_latest_predictions(predictions.filter(in_season)), FIXTURE_KEY, "left"
    )

    home_win, away_win, draw = RESULT_SYMBOLS
    pred, is_played = col("pred"), col("played")
    win_symbol = home_or_away_expr(f"'{home_win}'", f"'{away_win}'")
    predicted_points = (
        when(pred == win_symbol, WIN_POINTS)
        .when(pred == draw, TIE_POINTS)
        .when(pred.isin(*RESULT_SYMBOLS), 0)
    )
    metrics = {
        "pts": col("points"),
        "gd": col("margin"),
        "gf": when(is_played, col("gf")),
        "predicted_pts": when(~is_played, predicted_points),
        "n_open": when(~is_played & predicted_points.isNull(), 1),
    }
    totals = (
        explode_appearances(fixtures)
        .groupBy("league_id", "division", "team")
        .agg(
            *(
                F.sum(value * col("copies")).alias(name)
                for name, value in metrics.items()
            )
        )
        .fillna(0)
        .withColumn("projected_pts", col("pts") + col("predicted_pts"))
    )
    ranking_window = Window.partitionBy("league_id", "division").orderBy(
        *standings_sort_order("projected_pts")
    )
    return totals.withColumn("ranking", row_number().over(ranking_window))


def matchday_accuracy(fixtures: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy per matchday over played fixtures. Expects one prediction per fixture key."""
    n_correct = count_if(col("pred") == result_symbol(col("result")))
    return (
        filter_played_matches(fixtures)
        .join(predictions, FIXTURE_KEY)
        .groupBy(*MATCHDAY_KEY)
        .agg(count("*").alias("n_settled"), n_correct.alias("n_correct"))
        .withColumn("accuracy", col("n_correct") / col("n_settled"))
    )

"""Generate, store and evaluate predictions."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline import filesystem
from touchline.defaults import CURRENT_SEASON, TOP_DIVISION
from touchline.jobs import forecasting, metrics, prediction_store, training
from touchline.keys import FIXTURE_KEY, MATCHDAY_KEY
from touchline.ml.tuning import Grid
from touchline.operators import evaluation, predictions, selection, sketches
from touchline.operators.cleaning import with_results
from touchline.operators.features import ENGINEERED_FEATURES
from touchline.operators.finish_odds import finish_odds
from touchline.plans.staging import new_staging_path, get_staging_dir
from touchline.sources.store import Store
from touchline.sources.tables import load, load_matches, table_path

_MODEL_KEY = ["model_id"]


def get_or_train_default_model(spark: SparkSession, data_dir: str) -> str:
    """Return the path of this application's saved model for ``data_dir``, training it if none exists."""
    source_path = table_path(data_dir, "league_matches")
    version = uuid.uuid5(
        uuid.NAMESPACE_URL,
        f"{source_path}@{filesystem.get_modification_time(spark, source_path)}",
    )
    model_path = f"{get_staging_dir(spark)}/model-{version}"
    training.ensure_model(load_matches(spark, data_dir), model_path)
    return model_path


def _copy_prediction_store(spark: SparkSession, data_dir: str) -> Store:
    stored_df = load(spark, data_dir, "stored_predictions").drop("prediction_id")
    return Store(spark, new_staging_path(spark, "predictions")).start_with(stored_df)


def _load_scored_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_results(load(spark, data_dir, "scored_fixtures"))


def predict_matchday(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    division: int = TOP_DIVISION,
    matchday: int = 3,
) -> DataFrame:
    """Score one matchday with the saved model, export the predictions and upsert them into a copy of the store."""
    storage_args = (
        get_or_train_default_model(spark, data_dir),
        _copy_prediction_store(spark, data_dir),
        new_staging_path(spark, "forecast"),
    )
    return forecasting.predict_matchday(
        load_matches(spark, data_dir), season, division, matchday, *storage_args
    )


def predict_season(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    division: int = TOP_DIVISION,
) -> DataFrame:
    """Score a full season with the saved model, export the predictions and upsert them into a copy of the store."""
    storage_args = (
        get_or_train_default_model(spark, data_dir),
        _copy_prediction_store(spark, data_dir),
        new_staging_path(spark, "forecast"),
    )
    return forecasting.predict_season(
        load_matches(spark, data_dir), season, division, *storage_args
    )


def refresh_predictions(
    spark: SparkSession,
    data_dir: str,
    season: str = CURRENT_SEASON,
    league_id: int | None = None,
) -> DataFrame:
    """Rescore a season's remaining fixtures after applying feed updates, and return the old and new predictions."""
    input_dfs = load_matches(spark, data_dir), load(spark, data_dir, "match_updates")
    storage_args = (
        get_or_train_default_model(spark, data_dir),
        _copy_prediction_store(spark, data_dir),
        new_staging_path(spark, "forecast"),
    )
    refreshed_df = forecasting.refresh_predictions(
        *input_dfs, season, *storage_args, league_id
    )
    previous_df = predictions.get_latest_predictions(
        load(spark, data_dir, "stored_predictions")
    )
    fixture_columns = [
        "match_id",
        *MATCHDAY_KEY,
        "match_date",
        "home_team",
        "away_team",
    ]
    comparison_df = refreshed_df.join(
        previous_df.withColumnRenamed("pred", "old_pred"), FIXTURE_KEY, "left"
    )
    return comparison_df.select(
        *fixture_columns, *ENGINEERED_FEATURES, "old_pred", "pred", "confidence"
    )


def predict_unplayed(
    spark: SparkSession, data_dir: str, grid: Grid = Grid()
) -> DataFrame:
    """Train on all matches played before the cutoff date and predict the pending fixtures."""
    return forecasting.predict_unplayed(
        load_matches(spark, data_dir), new_staging_path(spark, "forecast"), grid=grid
    )


def select_requested_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fixtures matching each prediction request, or a placeholder row if none match."""
    return selection.requested_fixtures(
        load(spark, data_dir, "prediction_requests"), load_matches(spark, data_dir)
    )


def upsert_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored fixtures into a copy of the store, by fixture key."""
    scored_df = load(spark, data_dir, "scored_fixtures")
    return prediction_store.upsert_batch(
        scored_df,
        _copy_prediction_store(spark, data_dir),
        new_staging_path(spark, "upsert"),
    )


def evolve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the legacy store, evolve its schema to include ``confidence`` and append the current records."""
    store = Store(spark, new_staging_path(spark, "predictions")).start_with(
        load(spark, data_dir, "legacy_predictions")
    )
    prediction_store.append_records(load(spark, data_dir, "stored_predictions"), store)
    return store.read()


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the current season's final standings, assuming the stored predictions are correct."""
    return predictions.projected_standings(
        load_matches(spark, data_dir), load(spark, data_dir, "stored_predictions")
    )


def season_finish_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's final position probabilities for the current season from the stored predictions."""
    return finish_odds(
        load_matches(spark, data_dir), load(spark, data_dir, "stored_predictions")
    )


def publish_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each model's accuracy, confusion matrix and classification report; return the accuracies."""
    scored_df = load(spark, data_dir, "scored_fixtures")
    specs_df = load(spark, data_dir, "model_specs")
    return metrics.publish_model_metrics(
        scored_df, specs_df, new_staging_path(spark, "metrics")
    ).drop("always_home_accuracy")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted outcome."""
    return evaluation.confusion_matrix(
        evaluation.confusion_counts(_load_scored_fixtures(spark, data_dir), _MODEL_KEY)
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and specificity per outcome, along with their averages."""
    return evaluation.classification_report(
        evaluation.confusion_counts(_load_scored_fixtures(spark, data_dir), _MODEL_KEY)
    )


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's confidence with its observed accuracy."""
    return evaluation.confidence_calibration(
        _load_scored_fixtures(spark, data_dir), _MODEL_KEY
    )


def prediction_errors_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams that each model overrates and underrates most."""
    return evaluation.errors_by_team(_load_scored_fixtures(spark, data_dir), _MODEL_KEY)


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate confidence quantiles by model and predicted outcome."""
    return sketches.confidence_quantiles(load(spark, data_dir, "scored_fixtures"))

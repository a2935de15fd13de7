"""Run each streaming job until all available input is processed, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs.refresh import fill_features
from touchline.plans.staging import new_staging_path
from touchline.queries.forecasts import get_or_train_default_model
from touchline.sources.schemas import TABLE_SCHEMAS
from touchline.sources.store import Store
from touchline.sources.tables import load, load_matches, table_path
from touchline.streaming import feed, serving
from touchline.streaming.runner import read_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str = "match_updates"
) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_latest_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each fixture in the feed."""
    return feed.latest_fixtures(
        _read_table_stream(spark, data_dir), new_staging_path(spark, "stream")
    ).when_done()


def stream_live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current season's standings after applying all results, corrections and retractions in the feed."""
    standings_job = feed.live_standings(
        _read_table_stream(spark, data_dir),
        load_matches(spark, data_dir),
        new_staging_path(spark, "stream"),
    )
    return standings_job.when_done().drop("season")


def stream_team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's last five results and current unbeaten streak from the feed."""
    return feed.team_form(
        _read_table_stream(spark, data_dir), new_staging_path(spark, "stream")
    ).when_done()


def stream_daily_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per league and day, with separate counts for missing keys and missing or unparseable scores."""
    return feed.daily_counts(
        _read_table_stream(spark, data_dir), new_staging_path(spark, "stream")
    ).when_done()


def stream_settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of the stored predictions for each matchday with results in the feed."""
    stored_df = load(spark, data_dir, "stored_predictions")
    return feed.evaluate_live_predictions(
        _read_table_stream(spark, data_dir),
        stored_df,
        new_staging_path(spark, "stream"),
    ).when_done()


def stream_serve_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve each prediction request with the saved model and return the responses."""
    requests_df = _read_table_stream(spark, data_dir, "prediction_requests")
    output_dir = new_staging_path(spark, "stream")
    features = fill_features(
        load_matches(spark, data_dir), Store(spark, f"{output_dir}/features")
    )
    model_path = get_or_train_default_model(spark, data_dir)
    store = Store(spark, f"{output_dir}/predictions")
    return (
        serving.serve_predictions(requests_df, features, model_path, store, output_dir)
        .when_done()
        .drop("season")
    )

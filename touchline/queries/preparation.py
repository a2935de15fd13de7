"""Build pre-match features and preprocess them into model inputs."""

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import TRAINING_SEASONS
from touchline.jobs import refresh, reports
from touchline.ml import splitting
from touchline.ml.inputs import CATEGORICAL_COLUMNS, InputPreparer, TargetEncoder
from touchline.operators import (
    drift,
    features,
    head_to_head,
    profiling,
    selection,
    sketches,
)
from touchline.operators.cleaning import select_keyed_rows, filter_played_matches
from touchline.plans.staging import materialize, new_staging_path
from touchline.sources.store import Store
from touchline.sources.tables import load, load_matches


def _get_training_results(matches_df: DataFrame) -> DataFrame:
    return selection.filter_training_seasons(
        filter_played_matches(matches_df), TRAINING_SEASONS
    )


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and export league position, form and head-to-head features for each fixture."""
    return reports.export_features(
        load_matches(spark, data_dir), new_staging_path(spark, "features")
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh stored features, rebuilding only the seasons that feed updates can affect."""
    store = Store(spark, new_staging_path(spark, "features"))
    return refresh.refresh_features(
        load_matches(spark, data_dir), load(spark, data_dir, "match_updates"), store
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the training data and each league's pending fixtures."""
    features_df = materialize(features.match_features(load_matches(spark, data_dir)))
    baseline_df = selection.filter_training_seasons(features_df, TRAINING_SEASONS)
    return drift.feature_drift(baseline_df, features_df.filter(selection.is_pending()))


def running_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's running totals and dense rank after every fixture, using the feature pipeline's rules."""
    return features.running_table(load_matches(spark, data_dir))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-match form over a rolling window of its previous five fixtures."""
    return features.recent_form(load_matches(spark, data_dir))


def head_to_head_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both teams' recent head-to-head win rates for each fixture."""
    return head_to_head.head_to_head_ratios(load_matches(spark, data_dir))


def outcome_by_ranking_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome distribution by pre-match rank difference."""
    return features.outcome_by_ranking_gap(
        features.match_features(load_matches(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each engineered feature by match outcome."""
    return sketches.feature_quantiles(
        features.match_features(load_matches(spark, data_dir))
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the feature table."""
    return profiling.column_profile(
        features.match_features(load_matches(spark, data_dir))
    )


def select_training_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible training matches selected by each model's season spec, by season and outcome."""
    return selection.training_season_counts(
        load(spark, data_dir, "model_specs"), load_matches(spark, data_dir)
    )


def split_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each fixture as eligible for training, pending prediction, or neither."""
    return selection.split_by_date(load_matches(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training seasons' matches into a test set and five folds, stratified by outcome."""
    results_df = _get_training_results(load_matches(spark, data_dir))
    return splitting.stratified_split(
        results_df.select("match_id", "league_id", "season", "result")
    )


def split_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count home wins, away wins and draws in the train and test sets."""
    return splitting.class_counts(stratified_split(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for the three outcomes in the training seasons."""
    return splitting.class_weights(_get_training_results(load_matches(spark, data_dir)))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each fixture's season and teams using mean outcomes from the training seasons."""
    matches_df = load_matches(spark, data_dir)
    encoded_df = TargetEncoder.fit(_get_training_results(matches_df)).transform(
        select_keyed_rows(matches_df)
    )
    return encoded_df.select(
        "match_id", *(f"{name}_enc" for name in CATEGORICAL_COLUMNS)
    )


def scaled_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fixture's 18 model inputs, encoded and scaled using the training seasons' value ranges."""
    features_df = materialize(features.match_features(load_matches(spark, data_dir)))
    preparer, _ = InputPreparer.fit_transform(
        selection.filter_training_seasons(features_df, TRAINING_SEASONS)
    )
    return preparer.as_columns(features_df)

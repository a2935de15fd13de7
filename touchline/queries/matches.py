"""Load, clean and validate the match table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.jobs import ingest
from touchline.operators import cleaning, profiling, schedules, sketches
from touchline.plans.staging import new_staging_path
from touchline.sources.tables import load, load_matches


def load_and_export_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with an incomplete key, export the rest as CSV and read the export back."""
    return ingest.export_matches(
        load_matches(spark, data_dir), new_staging_path(spark, "export")
    )


def clean_match_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize team names and season labels, deduplicate fixtures and return each row's cleaning status."""
    audit_df = ingest.clean_archive(
        load_matches(spark, data_dir), new_staging_path(spark, "archive")
    )
    return audit_df.drop("match_date", "match_time")


def import_matches_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV export lines into a match table, quarantining those that are malformed or missing a key."""
    return ingest.import_csv_lines(
        load(spark, data_dir, "match_csv_lines"), new_staging_path(spark, "import")
    )


def merge_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving results, corrections and new fixtures from the feed into the match table."""
    updates_df = load(spark, data_dir, "match_updates")
    return ingest.merge_updates(
        load_matches(spark, data_dir), updates_df, new_staging_path(spark, "merge")
    )


def label_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with its goals, outcome and whether the match was played."""
    return cleaning.label_results(load_matches(spark, data_dir))


def repair_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's two-digit-year date under both century rules."""
    return cleaning.repair_dates(load_matches(spark, data_dir))


def kickoff_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's kickoff timestamp, weekday and time of day."""
    return cleaning.kickoff_parts(load_matches(spark, data_dir))


def first_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate appearances to one row per team and matchday."""
    return cleaning.first_appearances(load_matches(spark, data_dir))


def abbreviate_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's short code, flagging codes that are not unique within the league."""
    return cleaning.abbreviate_teams(
        load_matches(spark, data_dir), load(spark, data_dir, "team_codes")
    )


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matchdays and team count for each season and division."""
    return schedules.season_calendar(load_matches(spark, data_dir))


def division_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each division's teams into connected components, with no fixtures between components."""
    return schedules.division_groups(load_matches(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and missing values of each column in the match table."""
    return profiling.column_profile(load_matches(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows per league."""
    return profiling.duplicate_count(load_matches(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's overall date range and the date range of its missing scores."""
    return profiling.date_coverage(load_matches(spark, data_dir))


def first_and_last_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's first ten and last five fixtures."""
    return profiling.first_and_last_fixtures(load_matches(spark, data_dir))


def schedule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would distort standings or features, with the reason for each."""
    return profiling.schedule_audit(load_matches(spark, data_dir))


def approx_season_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of teams and pairings, per season and overall."""
    return sketches.season_coverage(load_matches(spark, data_dir))

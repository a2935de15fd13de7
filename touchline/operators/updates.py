"""Operators for the scraper's update feed, in which every row is a complete new version of one fixture."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, struct, when

from touchline.functions.dates import match_day
from touchline.functions.scores import is_played
from touchline.keys import FIXTURE_KEY
from touchline.operators.cleaning import has_full_key, select_keyed_rows
from touchline.operators.features import LEAGUE_YEAR_KEY, expand_league_years
from touchline.operators.head_to_head import HISTORY_YEARS

VERSIONED_COLUMNS = ["match_date", "match_time", "score"]


def latest_version_agg() -> Column:
    """Return an aggregate that selects the most recently scraped version, breaking ties by latest arrival."""
    return F.max(struct("scraped_at", "update_id", *VERSIONED_COLUMNS))


def latest_value_columns() -> list[str]:
    """Return the paths of the date, time and score fields in the ``newest`` struct."""
    return [f"newest.{name}" for name in VERSIONED_COLUMNS]


def get_latest_versions(updates: DataFrame) -> DataFrame:
    """Deduplicate updates to one row per fixture key, with the latest version in the ``newest`` struct."""
    return (
        select_keyed_rows(updates)
        .groupBy(*FIXTURE_KEY)
        .agg(latest_version_agg().alias("newest"))
    )


def apply_versions(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Update each match row to its key's latest version, setting ``merge_action`` to ``updated`` or ``kept``."""
    has_version = col("newest").isNotNull()
    merged_values = {
        name: when(has_version, col("newest")[name]).otherwise(col(name))
        for name in VERSIONED_COLUMNS
    }
    is_unchanged = array(*merged_values.values()) == array(*VERSIONED_COLUMNS)
    merge_action = when(is_unchanged, "kept").otherwise("updated")
    merged = matches.join(versions, FIXTURE_KEY, "left").withColumns(
        {**merged_values, "merge_action": merge_action}
    )
    return merged.select(*matches.columns, "merge_action")


def upsert_versions(matches: DataFrame, versions: DataFrame) -> DataFrame:
    """Run :func:`apply_versions` and add one ``inserted`` row with a null ``match_id`` for each new fixture."""
    existing_keys = matches.select(*FIXTURE_KEY).distinct()
    inserted = versions.join(existing_keys, FIXTURE_KEY, "left_anti").select(
        *FIXTURE_KEY, *latest_value_columns(), lit("inserted").alias("merge_action")
    )
    return apply_versions(matches, versions).unionByName(
        inserted, allowMissingColumns=True
    )


def find_stale_league_years(features: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the leagues and start years whose stored features are invalidated by the latest versions.

    A score change affects all years whose head-to-head lookback includes it; a date change affects only its own row.
    """
    score_changed = ~col("score").eqNullSafe(col("newest.score"))
    date_changed = ~col("match_date").eqNullSafe(match_day(col("newest.match_date")))
    changed = features.join(versions, FIXTURE_KEY).filter(score_changed | date_changed)
    stale_ranges = changed.groupBy(*LEAGUE_YEAR_KEY).agg(
        F.max(when(score_changed, HISTORY_YEARS).otherwise(0)).alias("reach")
    )
    return expand_league_years(stale_ranges, 0, col("reach"))


def daily_feed_counts(updates: DataFrame) -> DataFrame:
    """Count updates per league and day by data quality category. ``updates`` must already be deduplicated."""
    has_key, score = has_full_key(), col("score")
    return updates.groupBy(
        "league_id", col("scraped_at").cast("date").alias("feed_day")
    ).agg(
        count("*").alias("n_updates"),
        count_if(~has_key).alias("n_missing_key"),
        count_if(has_key & score.isNull()).alias("n_no_score"),
        count_if(has_key & is_played(score)).alias("n_played"),
        count_if(has_key & ~is_played(score)).alias("n_bad_score"),
    )

"""Repair the scraped match table: normalize team names and season labels, and deduplicate fixtures."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    first,
    format_string,
    isnull,
    lit,
    struct,
    when,
)

from touchline.functions.scores import is_played
from touchline.functions.seasons import extract_first_year
from touchline.keys import FIXTURE_KEY
from touchline.operators.cleaning import has_full_key


def normalize_season(season: Column) -> Column:
    """Normalize a season label to the format ``2019-2020``, or return null if it contains no year."""
    year = extract_first_year(season)
    return when(year.isNotNull(), format_string("%04d-%d", year, year + 1))


def find_season_repairs(matches: DataFrame) -> DataFrame:
    """Return each league's non-canonical season labels with their ``replacement``."""
    labels = matches.select("league_id", "season").distinct()
    return labels.withColumn("replacement", normalize_season(col("season"))).filter(
        "NOT season <=> replacement"
    )


def find_name_repairs(matches: DataFrame) -> DataFrame:
    """Return each league's non-canonical ``team`` names with their ``replacement``, which is null for blank names.

    Names refer to the same team if they differ only in leading or trailing spaces, case or Unicode form. The most
    frequent spelling is canonical.
    """

    # Spark has no built-in Unicode normalization. This UDF processes each distinct name once.
    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize("NFC", name.strip(" ").upper())
            for name in names.to_pylist()
        ]
        return pa.array(normalized, pa.string())

    names = matches.select(
        "league_id",
        explode(array_compact(array("home_team", "away_team"))).alias("team"),
    )
    frequency_window = Window.partitionBy("league_id", "identity").orderBy(
        desc("count"), "team"
    )
    return (
        names.groupBy("league_id", "team")
        .count()
        .withColumn("identity", normalize_names("team"))
        .withColumn(
            "replacement",
            when(col("identity") != "", first("team").over(frequency_window)),
        )
        .filter("NOT team <=> replacement")
        .select("league_id", "team", "replacement")
    )


def apply_repairs(matches: DataFrame, name_repairs: DataFrame) -> DataFrame:
    """Apply the repairs to every row, adding its ``status`` and a ``raw`` struct with the original values.

    The status is ``missing_key``, ``self_match``, ``duplicate`` or ``kept``. Deduplication prefers played rows over
    unplayed ones, then the most recently loaded row.
    """
    df = matches.withColumn("raw", struct("*")).withColumn(
        "season", normalize_season(col("season"))
    )
    for side in ("home_team", "away_team"):
        replacements = name_repairs.select(
            "league_id", col("team").alias(side), struct("replacement").alias("change")
        )
        canonical_name = when(isnull("change"), col(side)).otherwise(
            col("change.replacement")
        )
        df = (
            df.join(replacements, ["league_id", side], "left")
            .withColumn(side, canonical_name)
            .drop("change")
        )

    priority = struct(coalesce(is_played(col("score")), lit(False)), "match_id")
    # Join the retained rows back on match_id, so a heavily duplicated fixture does not become a hot key.
    retained_ids = (
        df.filter(has_full_key())
        .groupBy(*FIXTURE_KEY)
        .agg(F.max(priority)["match_id"].alias("winner"))
    )
    status = (
        when(~has_full_key(), "missing_key")
        .when(col("home_team") == col("away_team"), "self_match")
        .when(isnull("winner"), "duplicate")
        .otherwise("kept")
    )
    joined = df.join(
        retained_ids.select("winner"), col("match_id") == col("winner"), "left"
    )
    return joined.select(*matches.columns, status.alias("status"), "raw")

"""Unbeaten streaks, computed in date order across seasons and divisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_format, desc, format_string

from touchline.functions.dates import MAX_PIVOT_DATE, match_day
from touchline.keys import TEAM_KEY
from touchline.operators.cleaning import explode_appearances, filter_played_matches
from touchline.plans.relational import first_per_group, top_per_group
from touchline.plans.windows import Windows, apply_per_group


def unbeaten_streaks(matches: DataFrame) -> DataFrame:
    """Return every streak of wins and draws, keyed by team and its number of prior defeats."""

    def compute_streaks(appearances: DataFrame, windows: Windows) -> DataFrame:
        measures = {"defeats_before": count_if("lost")}
        return (
            windows.running(
                appearances, TEAM_KEY, ["day", "match_id", "is_away"], measures
            )
            .filter(~col("lost"))
            .groupBy(*TEAM_KEY, "defeats_before")
            .agg(
                F.min("day").alias("start_date"),
                F.max("day").alias("end_date"),
                count("*").alias("streak"),
            )
        )

    dated_matches = (
        filter_played_matches(matches)
        .withColumn("day", match_day(col("match_date"), MAX_PIVOT_DATE))
        .dropna(subset="day")
    )
    return apply_per_group(
        explode_appearances(dated_matches).withColumn("lost", col("margin") < 0),
        TEAM_KEY,
        compute_streaks,
    )


def longest_unbeaten_streaks(matches: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` teams per league by longest streak. If a team's streaks tie, the earliest is used."""
    longest_per_team = first_per_group(
        unbeaten_streaks(matches), TEAM_KEY, [desc("streak"), "defeats_before"]
    )
    formatted_dates = (
        date_format(date_col, "dd/MM/yyyy") for date_col in ("start_date", "end_date")
    )
    label = format_string("%s (%s - %s)", "team", *formatted_dates)
    return top_per_group(
        longest_per_team, ["league_id"], [desc("streak"), "team"], n
    ).select(
        "league_id",
        "ranking",
        "team",
        "streak",
        "start_date",
        "end_date",
        label.alias("label"),
    )

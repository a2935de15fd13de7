"""Reports on kickoff days and times, and on the structure of each season's schedule."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    sort_array,
)

from touchline.functions import dates
from touchline.functions.seasons import season_start
from touchline.keys import TABLE_KEY
from touchline.operators.cleaning import (
    explode_appearances,
    select_keyed_rows,
    filter_played_matches,
    with_kickoff,
    with_results,
)
from touchline.plans.components import find_connected_components


def weekday_distribution(matches: DataFrame) -> DataFrame:
    """Count played matches with a parseable date and time by season and weekday."""
    weekday_no = dates.weekday_number(col("kickoff_day")).alias("weekday_no")
    counts = (
        _filter_played_with_kickoff(matches)
        .groupBy("league_id", "season", weekday_no)
        .agg(count("*").alias("n"))
    )
    weekday = dates.weekday_name(col("weekday_no")).alias("weekday")
    return counts.select("league_id", "season", weekday, "weekday_no", "n")


def kickoff_distribution(matches: DataFrame) -> DataFrame:
    """Count played matches with a parseable date and time by season and exact kickoff time."""
    counts = (
        _filter_played_with_kickoff(matches)
        .groupBy("league_id", "season", "kickoff_minute")
        .agg(count("*").alias("n"))
    )
    return counts.select(
        "league_id",
        "season",
        dates.format_time_of_day(col("kickoff_minute")).alias("hour_label"),
        "n",
    )


def _filter_played_with_kickoff(matches: DataFrame) -> DataFrame:
    return with_kickoff(
        filter_played_matches(matches).filter(col("match_time").isNotNull())
    ).dropna(subset="kickoff_day")


def season_calendar(matches: DataFrame) -> DataFrame:
    """Return the start year, matchdays, team count and fixture count for each season and division."""
    return (
        explode_appearances(with_results(select_keyed_rows(matches)))
        .groupBy(*TABLE_KEY)
        .agg(
            season_start(col("season")).alias("season_start"),
            sort_array(collect_set("matchday")).alias("matchdays"),
            count_distinct("team").alias("n_teams"),
            count_if("is_away").alias("n_fixtures"),
        )
    )


def division_groups(matches: DataFrame) -> DataFrame:
    """Group each division's teams into connected components, which a single league table would mix together.

    Teams in different groups never play each other. Each group is labeled with its first team in sort order.
    """
    component_window = Window.partitionBy(*TABLE_KEY, "component")
    components = (
        find_connected_components(select_keyed_rows(matches), TABLE_KEY)
        .repartition(*TABLE_KEY)
        .withColumns(
            {
                "group_team": F.min("team").over(component_window),
                "group_size": count("*").over(component_window),
            }
        )
    )
    n_groups = count_if(col("team") == col("group_team")).over(
        Window.partitionBy(*TABLE_KEY)
    )
    return components.select(
        *TABLE_KEY, "team", "group_team", "group_size", n_groups.alias("n_groups")
    )

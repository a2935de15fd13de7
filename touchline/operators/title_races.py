"""Title race summaries: lead changes and the matchday each title was clinched."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    expr,
    isnull,
    lag,
    lead,
    max_by,
    sequence,
    struct,
    when,
)

from touchline.functions.scores import WIN_POINTS
from touchline.keys import TABLE_KEY
from touchline.operators.cleaning import explode_appearances, filter_played_matches
from touchline.operators.standings import TEAM_SEASON_KEY
from touchline.plans.windows import apply_per_group

_MATCHDAY_AGGREGATES = {
    "games": "count(*)",
    "pts": "sum(points)",
    "gd": "sum(margin)",
    "gf": "sum(gf)",
}


def title_races(matches: DataFrame) -> DataFrame:
    """Compute ``champion``, ``margin``, ``lead_changes``, ``leader_since`` and ``clinched_on`` per league table.

    A title is clinched once no other team could draw level by winning all its remaining matches.
    """
    return apply_per_group(
        filter_played_matches(matches),
        TABLE_KEY,
        lambda df, _: _summarize_title_races(df),
    )


def _summarize_title_races(played_matches: DataFrame) -> DataFrame:
    is_champion = col("team") == col("champion")
    max_possible_points = col("pts") + WIN_POINTS * (col("all_games") - col("games"))
    matchday_leaders = (
        _compute_running_totals(played_matches)
        .groupBy(*TABLE_KEY, "champion", "step")
        .agg(
            F.max("matchday").alias("matchday"),
            F.sum("games").alias("games"),
            F.min(_standings_sort_key())["team"].alias("leader"),
            (
                F.max(when(is_champion, col("pts")))
                - F.max(when(~is_champion, max_possible_points))
            ).alias("cushion"),
        )
    )
    previous_leader = lag("leader").over(Window.partitionBy(*TABLE_KEY).orderBy("step"))
    is_new_leader = col("new_leader")
    matchday = col("matchday")
    return (
        matchday_leaders.withColumn(
            "new_leader", ~previous_leader.eqNullSafe(col("leader"))
        )
        .groupBy(*TABLE_KEY)
        .agg(
            expr("max(games) DIV 2").alias("n_matches"),
            F.max("champion").alias("champion"),
            max_by("cushion", "step").alias("margin"),
            (count_if(is_new_leader) - 1).alias("lead_changes"),
            F.max(when(is_new_leader, matchday)).alias("leader_since"),
            F.min(when(isnull("cushion") | (col("cushion") > 0), matchday)).alias(
                "clinched_on"
            ),
        )
    )


def _standings_sort_key(prefix: str = "") -> Column:
    """Return a struct sort key that is smallest for the top-ranked team."""
    return struct(
        *((-col(prefix + name)).alias(name) for name in ("pts", "gd", "gf")), "team"
    )


def _compute_running_totals(played_matches: DataFrame) -> DataFrame:
    """Compute each team's running totals at every ``step``, the 1-based matchday index within its league table.

    Duplicate fixtures are aggregated before any window is applied. A team's totals are forward-filled until its next
    match, and are zero before its first match.
    """
    table_window = Window.partitionBy(*TABLE_KEY)
    team_window = Window.partitionBy(*TEAM_SEASON_KEY)
    running_window = team_window.orderBy("matchday")
    first_step = when(lag("own_step").over(running_window).isNull(), 1).otherwise(
        col("own_step")
    )
    last_step = coalesce(
        lead("own_step").over(running_window) - 1, F.max("own_step").over(table_window)
    )
    has_played = col("step") >= col("own_step")
    return (
        explode_appearances(played_matches)
        .groupBy(*TEAM_SEASON_KEY, "matchday")
        .agg(
            *(
                expr(agg_sql).alias(name)
                for name, agg_sql in _MATCHDAY_AGGREGATES.items()
            )
        )
        .withColumn("own_step", dense_rank().over(table_window.orderBy("matchday")))
        .withColumns(
            {
                f"all_{name}": F.sum(name).over(team_window)
                for name in _MATCHDAY_AGGREGATES
            }
        )
        .withColumns(
            {name: F.sum(name).over(running_window) for name in _MATCHDAY_AGGREGATES}
        )
        .withColumns(
            {
                "champion": F.min(_standings_sort_key("all_")).over(table_window)[
                    "team"
                ],
                "steps": sequence(first_step, last_step),
            }
        )
        .withColumn("step", explode("steps"))
        .withColumns(
            {
                name: when(has_played, col(name)).otherwise(0)
                for name in _MATCHDAY_AGGREGATES
            }
        )
        .withColumn("matchday", when(has_played, col("matchday")))
    )

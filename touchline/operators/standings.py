"""League standings at the end of a season, after each matchday, and before each fixture."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    reverse,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
)

from touchline.defaults import CURRENT_SEASON
from touchline.functions.scores import TIE_POINTS, WIN_POINTS
from touchline.keys import MATCHDAY_KEY, TABLE_KEY
from touchline.operators.cleaning import (
    APPEARANCE_ORDER,
    explode_appearances,
    filter_played_matches,
    parse_fixtures,
)
from touchline.plans.windows import Windows, apply_per_group

TEAM_SEASON_KEY = [*TABLE_KEY, "team"]
TOTAL_COLUMNS = ["gf", "ga", "gd", "w", "l", "t", "pts"]
FORM_LENGTH = 5
# Weights that combine points, goal difference and goals scored into a single sort key for ranking features.
RANKING_WEIGHTS = {"pts": 1000, "gd": 10, "gf": 1}


def standings_sort_order(points_col: str = "pts") -> list[Column]:
    """Return the sort order: points, goal difference and goals scored descending, then team name to break ties."""
    return [desc(points_col), desc("gd"), desc("gf"), asc("team")]


def standings_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over appearances: goals for and against, wins, losses and ties."""
    goal_aggs = {name: F.expr(f"sum(coalesce({name}, 0))") for name in ("gf", "ga")}
    return goal_aggs | {
        outcome.lower(): F.expr(f"count_if(outcome = '{outcome}')") for outcome in "WLT"
    }


def with_points(totals: DataFrame, win_points: int = WIN_POINTS) -> DataFrame:
    """Add goal difference ``gd`` and points ``pts`` to the totals from :func:`standings_aggregates`."""
    return totals.selectExpr(
        "*", "gf - ga AS gd", f"w * {win_points:d} + t * {TIE_POINTS} AS pts"
    )


def league_tables(matches: DataFrame, win_points: int = WIN_POINTS) -> DataFrame:
    """Compute the standings for each league, season and division from the matches played so far."""
    agg_exprs = (expr.alias(name) for name, expr in standings_aggregates().items())
    totals = with_points(
        explode_appearances(filter_played_matches(matches))
        .groupBy(*TEAM_SEASON_KEY)
        .agg(*agg_exprs),
        win_points,
    )
    ranking = row_number().over(
        Window.partitionBy(*TABLE_KEY).orderBy(*standings_sort_order())
    )
    return totals.select(*TABLE_KEY, ranking.alias("ranking"), "team", *TOTAL_COLUMNS)


def final_standings(
    matches: DataFrame,
    unfinished_seasons: Sequence[str] = (CURRENT_SEASON,),
    win_points: int = WIN_POINTS,
) -> DataFrame:
    """Compute the standings for all seasons except ``unfinished_seasons``."""
    return league_tables(
        matches.filter(~col("season").isin(*unfinished_seasons)), win_points
    )


def matchday_standings(matches: DataFrame, win_points: int = WIN_POINTS) -> DataFrame:
    """Compute standings and recent results after each matchday, ranking only the teams that played on it."""

    def compute_standings(played_matches: DataFrame, windows: Windows) -> DataFrame:
        form_aggs = {"last_5": collect_list("outcome")}
        df = explode_appearances(played_matches).select(
            *TEAM_SEASON_KEY, *APPEARANCE_ORDER, "gf", "ga", "outcome"
        )
        df = with_points(
            windows.running(
                df, TEAM_SEASON_KEY, APPEARANCE_ORDER, standings_aggregates()
            ),
            win_points,
        )
        df = windows.trailing(
            df, TEAM_SEASON_KEY, APPEARANCE_ORDER, (1 - FORM_LENGTH, 0), form_aggs
        )
        df = windows.running(
            df, MATCHDAY_KEY, standings_sort_order(), {"ranking": row_number()}
        )
        return df.select(
            *MATCHDAY_KEY,
            "ranking",
            "team",
            *TOTAL_COLUMNS,
            reverse("last_5").alias("last_5"),
        )

    return apply_per_group(filter_played_matches(matches), TABLE_KEY, compute_standings)


def table_before_kickoff(matches: DataFrame) -> DataFrame:
    """Compute both teams' games, points and goal difference as of the day before each dated fixture.

    Ordering by date rather than matchday means that a postponed match counts only once it is played.
    """
    measures = {"games": count("points"), "pts": F.sum("points"), "gd": F.sum("margin")}

    def compute_prior_totals(fixtures: DataFrame, windows: Windows) -> DataFrame:
        df = explode_appearances(fixtures).withColumn("day", unix_date("match_date"))
        df = windows.earlier(df, TEAM_SEASON_KEY, "day", None, measures)
        pivot_exprs = (
            F.max(when(col("side") == side, col(name))).alias(f"{side}_{name}")
            for side in ("home", "away")
            for name in measures
        )
        return (
            df.groupBy("match_id", *TABLE_KEY, "match_date")
            .agg(*pivot_exprs)
            .drop("season", "division")
        )

    return apply_per_group(
        parse_fixtures(matches).filter(col("match_date").isNotNull()),
        TABLE_KEY,
        compute_prior_totals,
    )


def current_form(versions: DataFrame) -> DataFrame:
    """Compute each team's recent results, form averages and unbeaten streak from the latest fixture versions."""
    latest_first = [desc("matchday"), desc("update_id"), desc("is_away")]

    def compute_form(played_matches: DataFrame, windows: Windows) -> DataFrame:
        df = windows.running(
            explode_appearances(played_matches),
            TEAM_SEASON_KEY,
            latest_first,
            {"age": row_number()},
        )
        is_recent = col("age") <= FORM_LENGTH
        last_defeat_age = F.min(when(col("outcome") == "L", col("age")))
        return df.groupBy(*TEAM_SEASON_KEY).agg(
            count("*").alias("games"),
            sort_array(collect_list(when(is_recent, struct("age", "outcome"))))[
                "outcome"
            ].alias("last_5"),
            avg(when(is_recent, col("margin"))).alias("goal_form"),
            avg(when(is_recent, col("points"))).alias("points_form"),
            coalesce(last_defeat_age - 1, count("*")).alias("unbeaten_run"),
        )

    return apply_per_group(filter_played_matches(versions), TABLE_KEY, compute_form)

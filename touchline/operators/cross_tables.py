"""Build the home-by-away results matrix for each season and division.

A table of ``n`` teams has ``n * n`` cells, roughly its number of fixtures. Results are deduplicated before the join, so
repeated fixtures cause no fan-out, and large tables are salted by home team to spread them across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    min_by,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from touchline.keys import TABLE_KEY
from touchline.operators.cleaning import filter_played_matches, with_team_codes
from touchline.plans.limits import max_group_rows
from touchline.plans.relational import repartition_by_keys
from touchline.plans.staging import materialize
from touchline.plans.windows import apply_per_group

EMPTY_CELL = "-"
# Heatmap intensity decreases with the goal margin, which is capped at this value.
_MAX_HEATMAP_MARGIN = 5
_CELL_KEY = [*TABLE_KEY, "home_team", "away_team"]
_GOAL_COLUMNS = ["home_goals", "away_goals"]


def _get_valid_results(matches: DataFrame) -> DataFrame:
    return filter_played_matches(matches).filter(col("home_team") != col("away_team"))


def _get_distinct_teams(matches: DataFrame) -> DataFrame:
    return (
        _get_valid_results(matches)
        .select(*TABLE_KEY, explode(array("home_team", "away_team")).alias("team"))
        .distinct()
    )


def build_team_grid(teams: DataFrame) -> DataFrame:
    """Build every (``home_team``, ``away_team``) pair in each table, keeping the away team's other columns.

    The self-join is salted by home team, with enough buckets to keep each bucket's cells within the per-task row limit.
    """
    n_cells = F.pow(count("*").over(Window.partitionBy(*TABLE_KEY)), 2)
    sized_df = materialize(
        teams.withColumn("n_shares", ceil(n_cells / max_group_rows(teams.sparkSession)))
    )
    n_buckets = col("n_shares")
    salted_key = [*TABLE_KEY, "share"]
    home_teams = sized_df.withColumn("share", pmod(xxhash64("team"), n_buckets)).select(
        *salted_key, "team"
    )
    away_teams = sized_df.withColumn("share", explode(sequence(lit(0), n_buckets - 1)))
    return (
        repartition_by_keys(
            home_teams.withColumnRenamed("team", "home_team"), salted_key
        )
        .join(
            repartition_by_keys(
                away_teams.withColumnRenamed("team", "away_team"), salted_key
            ),
            salted_key,
        )
        .drop("share", "n_shares")
    )


def _deduplicate_results(results: DataFrame) -> DataFrame:
    return results.groupBy(*_CELL_KEY).agg(
        *(min_by(name, "match_id").alias(name) for name in _GOAL_COLUMNS)
    )


def _with_scores(cells: DataFrame) -> DataFrame:
    home_goals, away_goals = map(col, _GOAL_COLUMNS)
    score = when(home_goals.isNull(), EMPTY_CELL).otherwise(
        concat_ws(":", home_goals, away_goals)
    )
    return cells.withColumns(
        {"score": score, "goal_diff": coalesce(home_goals - away_goals, lit(0))}
    )


def _join_scores(cells: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the ``score`` and ``goal_diff`` of each cell's first result."""
    return _with_scores(
        cells.join(_deduplicate_results(_get_valid_results(matches)), _CELL_KEY, "left")
    )


def _build_small_grids(results: DataFrame) -> DataFrame:
    """Build cells with scores for tables that fit in one task, within each partition and without a join."""
    home_result = when(
        col("team") == col("home_team"), struct("away_team", struct(*_GOAL_COLUMNS))
    )
    return _with_scores(
        _deduplicate_results(results)
        .withColumn("team", explode(array("home_team", "away_team")))
        .groupBy(*TABLE_KEY, "team")
        .agg(map_from_entries(collect_list(home_result)).alias("hosted"))
        .withColumn(
            "visitors", collect_list("team").over(Window.partitionBy(*TABLE_KEY))
        )
        .select(
            *TABLE_KEY,
            col("team").alias("home_team"),
            "hosted",
            explode("visitors").alias("away_team"),
        )
        .withColumn("goals", try_element_at("hosted", "away_team"))
        .select(*_CELL_KEY, "goals.*")
    )


def _build_cells(matches: DataFrame) -> DataFrame:
    """Build cells with scores for all tables. Only tables with too many cells for one task use the salted join."""
    is_large = F.pow("count", 2) > max_group_rows(matches.sparkSession)
    large_keys = materialize(
        _get_distinct_teams(matches)
        .groupBy(*TABLE_KEY)
        .count()
        .filter(is_large)
        .select(*TABLE_KEY)
    )
    small_df, large_df = (
        _get_valid_results(matches).join(large_keys, TABLE_KEY, how)
        for how in ("left_anti", "left_semi")
    )
    cells = apply_per_group(
        small_df, TABLE_KEY, lambda results, _: _build_small_grids(results)
    )
    return (
        cells
        if large_keys.isEmpty()
        else cells.unionByName(
            _join_scores(build_team_grid(_get_distinct_teams(large_df)), large_df)
        )
    )


def cross_result_cells(matches: DataFrame) -> DataFrame:
    """Return one row per cell, with its outcome class and heatmap intensity."""
    cells = _build_cells(matches).select(*_CELL_KEY, "score", "goal_diff")
    goal_diff = col("goal_diff")
    cell_class = (
        when(col("score") == EMPTY_CELL, "empty")
        .when(goal_diff > 0, "home")
        .when(goal_diff < 0, "away")
        .otherwise("draw")
    )
    margin = least(F.abs(goal_diff), lit(_MAX_HEATMAP_MARGIN))
    intensity = when(goal_diff != 0, 0.5 + 0.5 * (1 - margin / _MAX_HEATMAP_MARGIN))
    return cells.withColumns({"cell_class": cell_class, "intensity": intensity})


def cross_results_matrix(matches: DataFrame, code_overrides: DataFrame) -> DataFrame:
    """Return one row per home team, with cells sorted by away team code. Duplicate codes get a numeric suffix."""
    code_window = Window.partitionBy(*TABLE_KEY, "team_code")
    suffix = when(
        count("*").over(code_window) > 1, row_number().over(code_window.orderBy("team"))
    )
    team_codes = with_team_codes(_get_distinct_teams(matches), code_overrides)
    cell = struct("team_code", "away_team", "heading", "score", "goal_diff")
    return (
        _join_scores(
            build_team_grid(
                team_codes.withColumn("heading", concat_ws("", "team_code", suffix))
            ),
            matches,
        )
        .groupBy(*TABLE_KEY, "home_team")
        .agg(sort_array(collect_list(cell)).alias("cells"))
        .select(
            *TABLE_KEY,
            "home_team",
            col("cells.heading").alias("away_codes"),
            col("cells.score").alias("scores"),
            col("cells.goal_diff").alias("goal_diffs"),
        )
    )

"""Pre-match features for each fixture: table position, recent form and head-to-head history.

Features are computed in matchday order within a league, start year and division. By default an unplayed
fixture counts as a tie and leaves its teams unranked until they play again; with
``unplayed_as_tie=False`` it earns no points and the teams keep their totals.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    avg,
    col,
    count,
    count_if,
    dense_rank,
    desc_nulls_last,
    explode,
    get,
    lag,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from touchline.functions.scores import HOME_WIN, outcome_counts
from touchline.functions.seasons import season_start
from touchline.functions.teams import sorted_team_pair
from touchline.operators import feature_arrays
from touchline.operators.cleaning import (
    APPEARANCE_ORDER,
    explode_appearances,
    parse_fixtures,
    with_season_start,
)
from touchline.operators.head_to_head import (
    HISTORY_YEARS,
    TEAM_PAIR_KEY,
    RATIO_COLUMNS,
    with_head_to_head,
)
from touchline.operators.standings import (
    FORM_LENGTH,
    RANKING_WEIGHTS,
    TOTAL_COLUMNS,
    standings_aggregates,
    with_points,
)
from touchline.plans.relational import join_null_safe
from touchline.plans.staging import materialize
from touchline.plans.windows import (
    Probe,
    Windows,
    apply_per_group,
    apply_with_shared_shuffle,
)

LEAGUE_YEAR_KEY = ["league_id", "season_start"]
_LEAGUE_TABLE_KEY = [*LEAGUE_YEAR_KEY, "division"]
_SEASON_KEY = [*_LEAGUE_TABLE_KEY, "season"]
_TEAM_KEY = [*_LEAGUE_TABLE_KEY, "team"]
# Maximum number of season labels in an IN filter.
_MAX_FILTER_LABELS = 1000

_RANKING_SCORE_EXPR = " + ".join(
    f"{name} * {weight}" for name, weight in RANKING_WEIGHTS.items()
)

_FIXTURE_COLUMNS = [
    "match_id",
    "league_id",
    "season",
    "division",
    "matchday",
    "match_date",
    "home_team",
    "away_team",
    "score",
    "home_goals",
    "away_goals",
    "result",
    "season_start",
]

# Feature expressions with neutral defaults. The home and away structs hold each team's state before the matchday.
_FEATURE_EXPRS = {
    "home_ranking": "coalesce(home.ranking, int(n_teams))",
    "home_pts": "coalesce(home.pts, 0)",
    "home_gd": "coalesce(home.gd, 0)",
    "away_ranking": "coalesce(away.ranking, int(n_teams))",
    "away_pts": "coalesce(away.pts, 0)",
    "away_gd": "coalesce(away.gd, 0)",
    "hgd_last5": "coalesce(home.goal_form, 0)",
    "agd_last5": "coalesce(away.goal_form, 0)",
    "hpts_last5": "coalesce(home.points_form, 0)",
    "apts_last5": "coalesce(away.points_form, 0)",
    "hist_home_win_ratio": "coalesce(hist_home_win_ratio, 0.5)",
    "hist_away_win_ratio": "coalesce(hist_away_win_ratio, 0.5)",
}
ENGINEERED_FEATURES = list(_FEATURE_EXPRS)


def match_features(matches: DataFrame, unplayed_as_tie: bool = True) -> DataFrame:
    """Compute the twelve engineered features for each fixture with a complete key.

    Features fall back to neutral defaults where there is no history.

    Fixtures are grouped by team pair and then by league table, without a join. On large inputs, both steps share one
    shuffle for every league that fits in a task, and groups that fit in a task are aggregated as arrays instead of
    with window functions.
    """

    def compute_league_features(partitioned: DataFrame) -> DataFrame:
        fixtures = parse_fixtures(partitioned).select(*_FIXTURE_COLUMNS)
        return _with_defaults(
            feature_arrays.with_ratios_and_states(fixtures, unplayed_as_tie)
        )

    def compute_pair_ratios(partitioned: DataFrame) -> DataFrame:
        return feature_arrays.with_ratios(partitioned.select(*_FIXTURE_COLUMNS))

    def compute_table_features(partitioned: DataFrame) -> DataFrame:
        return _with_defaults(feature_arrays.with_states(partitioned, unplayed_as_tie))

    def compute_with_separate_shuffles(df: DataFrame, probe: Probe) -> DataFrame:
        with_history = apply_per_group(
            parse_fixtures(df).withColumns(sorted_team_pair()),
            TEAM_PAIR_KEY,
            _with_ratios,
            probe,
            compute_pair_ratios,
        )
        build_features = partial(
            _build_standings_features, unplayed_as_tie=unplayed_as_tie
        )
        return apply_per_group(
            with_history,
            _LEAGUE_TABLE_KEY,
            build_features,
            probe,
            compute_table_features,
        )

    size_probe = Probe(
        parse_fixtures(matches).withColumns(sorted_team_pair()),
        [*_LEAGUE_TABLE_KEY, *sorted_team_pair()],
    )
    return apply_with_shared_shuffle(
        matches,
        ["league_id"],
        compute_league_features,
        compute_with_separate_shuffles,
        size_probe,
    )


def _with_ratios(paired: DataFrame, windows: Windows) -> DataFrame:
    return with_head_to_head(paired, windows).selectExpr(
        *_FIXTURE_COLUMNS, *RATIO_COLUMNS
    )


def _build_standings_features(
    with_history: DataFrame, windows: Windows, unplayed_as_tie: bool
) -> DataFrame:
    # Pack the columns that the standings windows do not read into one struct, stored only on the fixture's away row.
    passthrough_columns = ", ".join(
        name for name in with_history.columns if name not in [*_SEASON_KEY, "match_id"]
    )
    df = _project_appearances(
        with_history, f"if(is_away, struct({passthrough_columns}), NULL) AS fixture"
    )
    df = _with_running_totals(df, windows, unplayed_as_tie).drop("w", "l", "t")
    df = _with_form(df, windows).drop("margin", "points", "n_played")
    df = _with_state_before_matchday(_with_ranking(df, windows), windows)
    fixture_window = Window.partitionBy(*_LEAGUE_TABLE_KEY, "match_id").orderBy(
        "is_away"
    )
    paired = df.withColumn("home", lag("before").over(fixture_window)).filter("is_away")
    return _with_defaults(
        paired.selectExpr(
            "match_id", *_SEASON_KEY, "fixture.*", "n_teams", "home", "before AS away"
        )
    )


def _with_defaults(states: DataFrame) -> DataFrame:
    return states.selectExpr(
        *_FIXTURE_COLUMNS,
        *(f"{expr} AS {name}" for name, expr in _FEATURE_EXPRS.items()),
    )


def build_features_for_league_years(
    matches: DataFrame, league_years: DataFrame
) -> DataFrame:
    """Compute :func:`match_features` for the given leagues and start years, using only the required history."""
    required_years = expand_league_years(league_years, -HISTORY_YEARS, 0)
    history = materialize(
        join_null_safe(
            with_season_start(matches), required_years, LEAGUE_YEAR_KEY, "left_semi"
        )
    )
    return join_null_safe(
        match_features(history), league_years, LEAGUE_YEAR_KEY, "left_semi"
    )


def build_features_for_seasons(matches: DataFrame, seasons: list[str]) -> DataFrame:
    """Compute :func:`match_features` for the given season labels, using only the required history."""
    year, (target_years, has_null_year) = col("season_start"), _start_years(seasons)
    # Unlike the label predicate, the year predicate is pushed down below the standings windows.
    is_target = (
        array_contains(target_years, year) | (year.isNull() & has_null_year)
    ) & col("season").isin(*seasons)
    return match_features(
        matches.filter(build_history_filter(matches, seasons))
    ).filter(is_target)


def build_history_filter(matches: DataFrame, seasons: list[str]) -> Column:
    """Build a predicate for the rows of ``matches`` that can affect the features of the given season labels.

    The matching labels are collected first, so the scan gets a simple IN filter that enables file skipping.
    """
    year, (target_years, has_null_year) = season_start(col("season")), _start_years(
        seasons
    )
    is_in_range = year.between(
        array_min(target_years) - HISTORY_YEARS, array_max(target_years)
    )
    is_history = is_in_range | (year.isNull() & has_null_year)
    # Materializing blocks predicate pushdown below the aggregate, so parsing runs once per label instead of per row.
    labels = (
        materialize(matches.select("season").distinct())
        .filter(is_history)
        .take(_MAX_FILTER_LABELS + 1)
    )
    return (
        is_history
        if len(labels) > _MAX_FILTER_LABELS
        else col("season").isin([row.season for row in labels])
    )


def _start_years(seasons: list[str]) -> tuple[Column, Column]:
    """Return the start years of the given season labels and whether any of those years is null."""
    years = array(*(season_start(lit(label)) for label in seasons)).cast("array<int>")
    return years, get(sort_array(years), 0).isNull()


def expand_league_years(
    league_years: DataFrame, start_offset: int, end_offset: Column | int
) -> DataFrame:
    """Expand each start year by the offsets from ``start_offset`` through ``end_offset``. A null year stays null."""
    offsets = league_years.withColumn(
        "shift", explode(sequence(lit(start_offset), lit(end_offset)))
    )
    return offsets.select(
        "league_id", (col("season_start") + col("shift")).alias("season_start")
    ).distinct()


def running_table(matches: DataFrame, unplayed_as_tie: bool = True) -> DataFrame:
    """Compute each team's running season totals and dense rank after each of its fixtures."""

    def compute_standings(fixtures: DataFrame, windows: Windows) -> DataFrame:
        df = _with_ranking(
            _with_running_totals(
                _project_appearances(fixtures, "side"), windows, unplayed_as_tie
            ),
            windows,
        )
        return df.select(
            "match_id",
            "side",
            *_LEAGUE_TABLE_KEY,
            "matchday",
            "team",
            *TOTAL_COLUMNS,
            "ranking",
        )

    return apply_per_group(
        parse_fixtures(matches), _LEAGUE_TABLE_KEY, compute_standings
    )


def recent_form(matches: DataFrame) -> DataFrame:
    """Compute each team's rolling mean goal difference and points over its previous five fixtures."""

    def compute_form(fixtures: DataFrame, windows: Windows) -> DataFrame:
        df = _with_form(_project_appearances(fixtures, "side"), windows)
        n_played = col("n_played").cast("int")
        return df.select(
            "match_id",
            "side",
            "league_id",
            "team",
            n_played,
            "goal_form",
            "points_form",
        )

    return apply_per_group(parse_fixtures(matches), _LEAGUE_TABLE_KEY, compute_form)


def outcome_by_ranking_gap(features: DataFrame) -> DataFrame:
    """Aggregate the outcomes of played fixtures by how many places the home team ranked above the away team."""
    gap = (col("away_ranking") - col("home_ranking")).alias("ranking_gap")
    result = col("result")
    return (
        features.filter(result.isNotNull())
        .groupBy(gap)
        .agg(
            count("*").alias("n"),
            *outcome_counts(result),
            (count_if(result == HOME_WIN) / count("*")).alias("home_win_rate"),
            avg(col("home_goals") - col("away_goals")).alias("mean_goal_diff"),
        )
    )


def _project_appearances(fixtures: DataFrame, extra_expr: str) -> DataFrame:
    """Explode fixtures into appearances and select the columns the standings windows need, plus ``extra_expr``."""
    result_columns = ["gf", "ga", "outcome", "margin", "points"]
    return explode_appearances(fixtures).selectExpr(
        *_SEASON_KEY, "team", *APPEARANCE_ORDER, *result_columns, extra_expr
    )


def _with_form(df: DataFrame, windows: Windows) -> DataFrame:
    """Add rolling form columns. An unplayed appearance counts towards the five-row frame but is not averaged."""
    form_aggregates = {
        "n_played": count("points"),
        "goal_form": avg("margin"),
        "points_form": avg("points"),
    }
    return windows.trailing(
        df, _TEAM_KEY, APPEARANCE_ORDER, (-FORM_LENGTH, -1), form_aggregates
    )


def _with_running_totals(
    df: DataFrame, windows: Windows, unplayed_as_tie: bool
) -> DataFrame:
    """Replace per-appearance goals with the team's running totals. Goal totals are null where the team is unranked."""
    is_played = col("points").isNotNull()
    if not unplayed_as_tie:
        df = df.withColumns(
            {name: when(is_played, col(name)) for name in ("gf", "ga", "outcome")}
        )
    df = with_points(
        windows.running(df, _TEAM_KEY, APPEARANCE_ORDER, standings_aggregates())
    ).drop("outcome")
    if unplayed_as_tie:
        df = df.withColumns(
            {name: when(is_played, col(name)) for name in ("gf", "ga", "gd")}
        )
    return df


def _with_ranking(df: DataFrame, windows: Windows) -> DataFrame:
    """Rank teams by their running totals within each matchday. Tied teams share a rank."""
    df = df.withColumn("merit", F.expr(_RANKING_SCORE_EXPR))
    df = windows.running(
        df,
        [*_LEAGUE_TABLE_KEY, "matchday"],
        [desc_nulls_last("merit")],
        {"ranking": dense_rank()},
    )
    return df.withColumn(
        "ranking", when(col("merit").isNotNull(), col("ranking"))
    ).drop("merit")


def _with_state_before_matchday(df: DataFrame, windows: Windows) -> DataFrame:
    """Add the ``before`` struct with the team's state before the matchday, and the league table's ``n_teams``.

    If a team has two fixtures on one matchday, both use its state before the first.
    """
    lag_exprs = {"previous": lag(struct("ranking", "pts", "gd"))}
    df = windows.trailing(df, _TEAM_KEY, APPEARANCE_ORDER, (-1, -1), lag_exprs)
    sort_key = struct(*APPEARANCE_ORDER)
    state = struct(
        *APPEARANCE_ORDER,
        "previous.ranking",
        "previous.pts",
        "previous.gd",
        "goal_form",
        "points_form",
    )
    # Each partition key is a prefix of the previous one, so all three windows share one sort.
    df = windows.overall(
        df, [*_SEASON_KEY, "team", "matchday"], {"before": F.min(state)}
    )
    df = windows.overall(df, [*_SEASON_KEY, "team"], {"debut": F.min(sort_key)})
    return windows.overall(
        df, _SEASON_KEY, {"n_teams": count_if(col("debut") == sort_key)}
    )

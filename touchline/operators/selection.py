"""Select fixtures by season spec, cut-off date or request."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    row_number,
    when,
)

from touchline.defaults import CUTOFF_DATE, SEASON_END
from touchline.functions.scores import outcome_counts
from touchline.functions.seasons import parse_season_spec, spec_seasons
from touchline.keys import TABLE_KEY
from touchline.operators.cleaning import (
    select_keyed_rows,
    filter_played_matches,
    parse_fixtures,
)
from touchline.plans.relational import join_null_safe
from touchline.plans.staging import materialize
from touchline.plans.windows import Probe, Windows, apply_per_group

# Join key for requests: one matchday of a league table, or all matchdays when asked_matchday is null.
_SELECTION_KEY = [*TABLE_KEY, "asked_matchday"]


def filter_by_selection(
    df: DataFrame,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
    division: int | None = None,
    matchday: int | None = None,
) -> DataFrame:
    """Filter by league, seasons, division and matchday; ``None`` skips a filter. Filters push down to the scan."""
    for name, value in {
        "league_id": league_id,
        "division": division,
        "matchday": matchday,
    }.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df if seasons is None else df.filter(col("season").isin(*seasons))


def filter_training_seasons(fixtures: DataFrame, spec: str) -> DataFrame:
    """Return the fixtures that have a result in the seasons selected by ``spec``."""
    return fixtures.filter(
        col("season").isin(*parse_season_spec(spec)) & col("result").isNotNull()
    )


def training_season_counts(specs: DataFrame, matches: DataFrame) -> DataFrame:
    """Count played matches by outcome for each season in each model's spec."""
    model_seasons = specs.select(
        "model_id", explode(spec_seasons(col("training_seasons"))).alias("season")
    )
    counts = (
        filter_played_matches(matches)
        .groupBy("season")
        .agg(count("*").alias("n_rows"), *outcome_counts(col("result")))
    )
    return (
        model_seasons.join(counts, "season", "left")
        .select("model_id", *counts.columns)
        .fillna(0)
    )


def is_trainable(cut_off: date = CUTOFF_DATE) -> Column:
    """Return whether a parsed fixture was played before the cut-off."""
    return col("result").isNotNull() & (col("match_date") < cut_off)


def is_pending(cut_off: date = CUTOFF_DATE, end_date: date = SEASON_END) -> Column:
    """Return whether a parsed fixture is unplayed and scheduled between the cut-off and ``end_date``."""
    return col("result").isNull() & col("match_date").between(cut_off, end_date)


def split_by_date(
    matches: DataFrame, cut_off: date = CUTOFF_DATE, end_date: date = SEASON_END
) -> DataFrame:
    """Assign each fixture to a ``subset``: ``trainable``, ``pending`` or ``neither``."""
    subset = when(is_trainable(cut_off), "trainable").when(
        is_pending(cut_off, end_date), "pending"
    )
    return parse_fixtures(matches).select(
        "match_id",
        "league_id",
        "match_date",
        "result",
        subset.otherwise("neither").alias("subset"),
    )


def _select_request_keys(requests: DataFrame) -> DataFrame:
    return requests.select(
        "request_id", *TABLE_KEY, col("matchday").alias("asked_matchday")
    )


def _explode_selection_keys(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into its two selection keys (its matchday and null) so requests match with an equi-join."""
    return fixtures.withColumn("asked_matchday", explode(array("matchday", lit(None))))


def join_requests_to_fixtures(requests: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Left join each request to its matching fixtures. An unmatched request yields one row with nulls."""
    return join_null_safe(
        _select_request_keys(requests),
        _explode_selection_keys(fixtures),
        _SELECTION_KEY,
        "left",
    ).drop("asked_matchday")


def filter_requested_fixtures(fixtures: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the fixtures that match at least one request, without duplicating rows."""
    requested_tables = (
        _select_request_keys(requests)
        .groupBy(*TABLE_KEY)
        .agg(
            bool_or(col("asked_matchday").isNull()).alias("_all"),
            collect_set("asked_matchday").alias("_matchdays"),
        )
    )
    is_requested = col("_all") | array_contains("_matchdays", col("matchday"))
    # Many requests reduce to a few league tables. Materializing gives Spark their actual size, so it can broadcast
    # them instead of shuffling the fixtures.
    return (
        fixtures.join(materialize(requested_tables), TABLE_KEY)
        .filter(is_requested)
        .select(*fixtures.columns)
    )


def requested_fixtures(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each request's fixtures numbered in matchday order, or a single ``not_found`` row.

    Fixtures are numbered once per selection key, regardless of how many requests share it.
    """
    request_keys = _select_request_keys(requests)

    def number_fixtures(fixtures: DataFrame, windows: Windows) -> DataFrame:
        return windows.running(
            fixtures,
            _SELECTION_KEY,
            ["matchday", "match_id"],
            {"fixture_no": row_number()},
        )

    candidates = _explode_selection_keys(select_keyed_rows(matches))
    requested = join_null_safe(candidates, request_keys, _SELECTION_KEY, "left_semi")
    numbered = apply_per_group(
        requested, _SELECTION_KEY, number_fixtures, Probe(candidates, _SELECTION_KEY)
    )
    return join_null_safe(request_keys, numbered, _SELECTION_KEY, "left").select(
        "request_id",
        coalesce("fixture_no", lit(0)).alias("fixture_no"),
        when(col("match_id").isNull(), "not_found").otherwise("found").alias("status"),
        "match_id",
        "matchday",
        "home_team",
        "away_team",
    )

"""Parse raw match rows into typed fixtures, played results and one row per team appearance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    make_dt_interval,
    substring,
    when,
)

from touchline.functions import dates, scores
from touchline.functions.seasons import season_start
from touchline.functions.teams import short_name
from touchline.keys import FIXTURE_KEY, MATCHDAY_KEY
from touchline.plans.relational import first_per_group

# Sort order of a team's appearances within one season: by matchday, load order, then home side first.
APPEARANCE_ORDER = ["matchday", "match_id", "is_away"]


def has_full_key() -> Column:
    """Return a predicate that is true when all fixture key columns are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FIXTURE_KEY))


def select_keyed_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a complete fixture key."""
    return df.filter(has_full_key())


def select_unkeyed_rows(df: DataFrame) -> DataFrame:
    """Return the rows with a null in the fixture key, the complement of :func:`select_keyed_rows`."""
    return df.filter(~has_full_key())


def with_results(df: DataFrame) -> DataFrame:
    """Add ``home_goals``, ``away_goals`` and the class label ``result``, which is null for unplayed matches.

    A source without a ``score`` column may provide the two goal columns instead. An existing ``result`` is preserved.
    """
    if "score" in df.columns:
        return _with_goals(df, *scores.parse_goals(col("score")))
    return _with_goals(
        df, col("home_goals").try_cast("int"), col("away_goals").try_cast("int")
    )


def _with_goals(df: DataFrame, home_goals: Column, away_goals: Column) -> DataFrame:
    goals_df = df.withColumns({"home_goals": home_goals, "away_goals": away_goals})
    if "result" in df.columns:
        return goals_df
    return goals_df.withColumn(
        "result", scores.result_class(col("home_goals"), col("away_goals"))
    )


def filter_played_matches(matches: DataFrame) -> DataFrame:
    """Return rows with a complete key and a parseable score, with results added. League reports are built on these.

    Rows that already have their goals and result are not parsed again.
    """
    if {"home_goals", "away_goals", "result"} <= set(matches.columns):
        return select_keyed_rows(matches).dropna(subset="result")
    score = col("score")
    return _with_goals(
        select_keyed_rows(matches).filter(scores.is_played(score)),
        *scores.parse_played_goals(score),
    )


def with_season_start(df: DataFrame) -> DataFrame:
    """Add ``season_start``, the year in which a row's season begins."""
    return df.withColumn("season_start", season_start(col("season")))


def parse_fixtures(matches: DataFrame) -> DataFrame:
    """Return all rows with a complete key, played or not, with results, ``season_start`` and parsed ``match_date``."""
    dated_df = select_keyed_rows(matches).withColumn(
        "match_date", dates.match_day(col("match_date"))
    )
    return with_season_start(with_results(dated_df))


def home_or_away_expr(home_expr: str, away_expr: str) -> Column:
    """Select the home or away SQL expression based on ``is_away``."""
    return expr(f"if(is_away, {away_expr}, {home_expr})")


def explode_appearances(fixtures: DataFrame) -> DataFrame:
    """Explode each fixture into a ``home`` row and an ``away`` row in a single scan.

    ``gf`` and ``ga`` are the team's goals for and against. ``margin`` and ``points`` are null for unplayed fixtures.
    """
    appearances = fixtures.withColumn("is_away", expr("explode(array(false, true))"))
    team_columns = {
        "side": home_or_away_expr("'home'", "'away'"),
        "team": home_or_away_expr("home_team", "away_team"),
        "opponent": home_or_away_expr("away_team", "home_team"),
        "gf": home_or_away_expr("home_goals", "away_goals"),
        "ga": home_or_away_expr("away_goals", "home_goals"),
        "margin": home_or_away_expr(
            "home_goals - away_goals", "away_goals - home_goals"
        ),
    }
    margin = col("margin")
    outcome_columns = {
        "played": margin.isNotNull(),
        "outcome": scores.outcome(margin),
        "points": scores.points(margin),
    }
    return appearances.withColumns(team_columns).withColumns(outcome_columns)


def label_results(matches: DataFrame) -> DataFrame:
    """Return each match's goals, a ``played`` flag, and its result as a class label and as a symbol."""
    result = col("result")
    return with_results(matches).select(
        "match_id",
        "home_goals",
        "away_goals",
        result.isNotNull().alias("played"),
        "result",
        scores.result_symbol(result).alias("symbol"),
    )


def repair_dates(matches: DataFrame) -> DataFrame:
    """Parse each match date with both the default century rule and the pivot used for streaks."""
    raw_date = col("match_date")
    return matches.select(
        "match_id",
        dates.match_day(raw_date).alias("repaired_date"),
        dates.match_day(raw_date, dates.MAX_PIVOT_DATE).alias("pivot_date"),
    )


def with_kickoff(matches: DataFrame) -> DataFrame:
    """Add ``kickoff_day`` and ``kickoff_minute``. Both are null if either the date or the time fails to parse."""
    day = col("kickoff_day")
    minute = col("kickoff_minute")
    parsed = {
        "kickoff_day": dates.match_day(col("match_date")),
        "kickoff_minute": dates.minute_of_day(col("match_time")),
    }
    validated = {
        "kickoff_day": when(minute.isNotNull(), day),
        "kickoff_minute": when(day.isNotNull(), minute),
    }
    return matches.withColumns(parsed).withColumns(validated)


def kickoff_parts(matches: DataFrame) -> DataFrame:
    """Return each match's kickoff as a timestamp without time zone, a weekday, a decimal hour and ``HH:MM``."""
    day = col("kickoff_day")
    minute = col("kickoff_minute")
    return with_kickoff(matches).select(
        "match_id",
        (day.cast("timestamp_ntz") + make_dt_interval(mins=minute)).alias("kickoff"),
        dates.weekday_name(dates.weekday_number(day)).alias("weekday"),
        (floor(minute / 60) + minute % 60 / 60).alias("kickoff_hour"),
        dates.format_time_of_day(minute).alias("hour_label"),
    )


def first_appearances(matches: DataFrame) -> DataFrame:
    """Deduplicate appearances to one row per team and matchday, keeping the first."""
    key = [*MATCHDAY_KEY, "team"]
    deduped = first_per_group(
        explode_appearances(with_results(select_keyed_rows(matches))),
        key,
        ["match_id", "is_away"],
    )
    return deduped.select(
        *key, "match_id", "side", "opponent", "gf", "ga", "played", "outcome"
    )


def with_team_codes(teams: DataFrame, code_overrides: DataFrame) -> DataFrame:
    """Add ``team_code``: the manual override for the team's short name, falling back to its first three letters."""
    joined = teams.withColumn("short_name", short_name(col("team"))).join(
        code_overrides, "short_name", "left"
    )
    return joined.withColumn(
        "team_code", coalesce("team_code", substring("short_name", 1, 3))
    ).drop("short_name")


def abbreviate_teams(matches: DataFrame, code_overrides: DataFrame) -> DataFrame:
    """Return each team's code and flag collisions with other teams in the same league."""
    teams = (
        matches.select(
            "league_id", explode(array("home_team", "away_team")).alias("team")
        )
        .dropna()
        .distinct()
    )
    team_codes = with_team_codes(teams, code_overrides)
    teams_per_code = count("*").over(Window.partitionBy("league_id", "team_code"))
    return team_codes.select(
        "league_id", "team", "team_code", (teams_per_code > 1).alias("collides")
    )

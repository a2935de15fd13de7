"""Tests for strict string parsing, where invalid input becomes null. Malformed values are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array, col

from tests.support import fixture, create_matches_df, create_df, values
from touchline.functions import dates, scores, seasons, teams
from touchline.operators import cleaning


def assert_parses_to(spark, parser, expected: dict) -> None:
    input_df = create_df(spark, "text string", ({"text": text} for text in expected))
    assert dict(input_df.select("text", parser(col("text"))).collect()) == expected


def test_parse_goals_parses_home_and_away_independently(spark):
    expected = {
        "12:1": [12, 1],
        " 02 : 1 ": [2, 1],
        "x:1": [None, 1],
        "3": [3, None],
        "2:": [2, None],
        "1:0\n": [1, None],
        "1000:0": [None, 0],
        "\t1:+1": [None, None],
        "1:2:3": [None, None],
        "١:٢": [None, None],
        None: [None, None],
    }
    assert_parses_to(spark, lambda score: array(*scores.parse_goals(score)), expected)


def test_with_results_accepts_goal_columns_instead_of_score(spark):
    df = create_df(
        spark,
        "home_goals string, away_goals int",
        [{"home_goals": text, "away_goals": 1} for text in "0x"],
    )
    assert values(cleaning.with_results(df), "home_goals", "result") == [
        (None, None),
        (0, scores.AWAY_WIN),
    ]


def test_result_symbol_maps_unknown_codes_to_draw(spark):
    expected = {"0": "1", "1": "2", "2": "X", "7": "X", "-1": "X", None: None}
    assert_parses_to(
        spark, lambda code: scores.result_symbol(code.cast("int")), expected
    )


def test_two_digit_years_resolve_to_century_ending_in_2025(cramped):
    expected = {
        "2/10/29": date(1929, 2, 10),
        "1/1/25": date(2025, 1, 1),
        "01/02/25": date(1925, 1, 2),
        "2/29/00": date(2000, 2, 29),
        "12/30/11": date(2011, 12, 30),
        "2/30/25": None,
        "13/1/20": None,
        "9/12/2020": None,
        " 9/5/20": None,
        "TBC": None,
    }
    assert_parses_to(cramped, dates.match_day, expected)


def test_streak_dates_pivot_after_2021(spark):
    expected = {"12/31/21": date(2021, 12, 31), "1/1/22": date(1922, 1, 1)}
    assert_parses_to(
        spark, lambda raw: dates.match_day(raw, dates.MAX_PIVOT_DATE), expected
    )


def test_parses_12_and_24_hour_times(spark):
    expected = {
        "4:30 PM": "16:30",
        "16:30": "16:30",
        "12:00 AM": "00:00",
        "12:05 PM": "12:05",
        "08:05 AM": "08:05",
        "0:30 AM": None,
        "13:30 PM": None,
        "4:30 pm": None,
        "24:00": None,
        "4:60": None,
    }
    assert_parses_to(
        spark, lambda raw: dates.format_time_of_day(dates.minute_of_day(raw)), expected
    )


def test_kickoff_requires_date_and_time_and_ignores_session_time_zone(cramped):
    # 30 December 2011 does not exist in the session time zone.
    rows = [
        fixture(match_date="12/30/11", match_time="4:30 PM"),
        fixture(),
        fixture(match_date="", match_time="9:00"),
    ]
    assert values(cleaning.kickoff_parts(create_matches_df(cramped, rows))) == [
        (1, datetime(2011, 12, 30, 16, 30), "Friday", 16.5, "16:30"),
        (2, None, None, None, None),
        (3, None, None, None, None),
    ]


def test_parses_season_start_year(spark):
    expected = {
        "2019-2020": [2019, 2019],
        "2019/20": [2019, 2019],
        " 2019 ": [2019, 2019],
        "19-20": [19, None],
        "Season 2019-2020": [None, 2019],
        "1234567890": [None, 1234],
        "n/a": [None, None],
    }
    assert_parses_to(
        spark,
        lambda label: array(
            seasons.season_start(label), seasons.extract_first_year(label)
        ),
        expected,
    )


def test_spark_and_python_season_spec_parsers_agree(spark):
    expected = {
        " 2010:2011 ": ["2010-2011", "2011-2012"],
        "2019/20": ["2019/20"],
        "2020:2010": [],
        "09:9": ["9-10"],
    }
    invalid_specs = ["first:last", "1:2:3", "2010: 2011", "12345:12346"]
    assert_parses_to(
        spark, seasons.spec_seasons, expected | dict.fromkeys(invalid_specs)
    )
    assert {spec: seasons.parse_season_spec(spec) for spec in expected} == expected
    for spec in invalid_specs:
        with pytest.raises(ValueError, match="neither a season label nor a range"):
            seasons.parse_season_spec(spec)


def test_short_name_strips_prefixes_in_order(spark):
    expected = {
        "Real SD Alton": "ALTON",
        "FC Real Alton": "REAL ALTON",
        "CA FC Bree": "FC BREE",
        " Real Cole": " REAL COLE",
        "Straße Unión": "STRASSE UNIÓN",
    }
    assert_parses_to(spark, teams.short_name, expected)

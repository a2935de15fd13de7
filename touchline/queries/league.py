"""Queries for league standings, rank histories, records and ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.defaults import TOP_DIVISION
from touchline.jobs import refresh, reports, reviews
from touchline.operators import (
    cross_tables,
    divisions,
    elo,
    results,
    schedules,
    standings,
    streaks,
    strengths,
)
from touchline.operators.mini_leagues import mini_leagues
from touchline.operators.selection import filter_by_selection
from touchline.plans.staging import materialize, new_staging_path
from touchline.sources.store import Store
from touchline.sources.tables import load, load_matches


def _standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the final standings to avoid recomputation in reports that read them several times."""
    return materialize(standings.final_standings(load_matches(spark, data_dir)))


def final_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the final standings for each completed season and division."""
    return reports.publish_final_standings(
        load_matches(spark, data_dir), new_staging_path(spark, "standings")
    )


def matchday_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the standings after every matchday, with each team's last five results."""
    return reports.publish_matchday_standings(
        load_matches(spark, data_dir), new_staging_path(spark, "standings")
    )


def refresh_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the standings affected by feed updates and return each team's change in position."""
    store = Store(spark, new_staging_path(spark, "standings"))
    return refresh.refresh_standings(
        load_matches(spark, data_dir), load(spark, data_dir, "match_updates"), store
    )


def table_before_kickoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' season-to-date totals before each fixture."""
    return standings.table_before_kickoff(load_matches(spark, data_dir))


def league_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve report tables and return their row counts per league."""
    return reports.league_report(
        load_matches(spark, data_dir), new_staging_path(spark, "report")
    )


def season_reviews(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
    division: int | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Publish a review of each completed season and division, and return its title race summary."""
    output_dir = new_staging_path(spark, "reviews")
    return reviews.publish_reviews(
        load_matches(spark, data_dir), output_dir, league_id, seasons, division, top_n
    )


def watchlist_mini_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all-time standings for each watchlist, using only matches between its teams."""
    return mini_leagues(
        load_matches(spark, data_dir), load(spark, data_dir, "team_watchlists")
    )


def result_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win, away win and draw rates for each league."""
    return results.result_distribution(load_matches(spark, data_dir))


def home_advantage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each league's home advantage by decade with the figure across all leagues."""
    return results.home_advantage_trend(load_matches(spark, data_dir))


def team_goal_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all-time goals scored and conceded by team and division."""
    return results.team_goal_totals(load_matches(spark, data_dir))


def top_goal_teams(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    division: int = TOP_DIVISION,
    top_n: int = 10,
) -> DataFrame:
    """Return each league's top teams by goals scored and by goals conceded in a division."""
    return results.top_goal_teams(
        filter_by_selection(load_matches(spark, data_dir), league_id), top_n, division
    )


def biggest_wins(
    spark: SparkSession, data_dir: str, league_id: int | None = None, top_n: int = 10
) -> DataFrame:
    """Return each league's largest wins by goal margin."""
    return results.biggest_wins(
        filter_by_selection(load_matches(spark, data_dir), league_id), top_n
    )


def rivalry_records(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    teams: Sequence[str] | None = None,
) -> DataFrame:
    """Return the all-time head-to-head record for each pair of opponents, optionally limited to ``teams``."""
    matches_df = filter_by_selection(load_matches(spark, data_dir), league_id)
    return (
        results.rivalry_records(matches_df)
        if teams is None
        else results.rivalry(matches_df, *teams)
    )


def weekday_distribution(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Count matches by season and weekday."""
    return schedules.weekday_distribution(
        filter_by_selection(load_matches(spark, data_dir), league_id, seasons)
    )


def kickoff_distribution(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
) -> DataFrame:
    """Count matches by season and kickoff time."""
    return schedules.kickoff_distribution(
        filter_by_selection(load_matches(spark, data_dir), league_id, seasons)
    )


def cross_results_matrix(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
    division: int | None = None,
) -> DataFrame:
    """Return the home-by-away results matrix for each season and division, with one row per home team."""
    matches_df = filter_by_selection(
        load_matches(spark, data_dir), league_id, seasons, division
    )
    return cross_tables.cross_results_matrix(
        matches_df, load(spark, data_dir, "team_codes")
    )


def cross_result_cells(
    spark: SparkSession,
    data_dir: str,
    league_id: int | None = None,
    seasons: Sequence[str] | None = None,
    division: int | None = None,
) -> DataFrame:
    """Return the home-by-away results matrix for each season and division in long format, with one row per cell."""
    return cross_tables.cross_result_cells(
        filter_by_selection(load_matches(spark, data_dir), league_id, seasons, division)
    )


def unbeaten_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's unbeaten streaks."""
    return streaks.unbeaten_streaks(load_matches(spark, data_dir))


def longest_unbeaten_streaks(
    spark: SparkSession, data_dir: str, league_id: int | None = None, top_n: int = 15
) -> DataFrame:
    """Return the teams with the longest unbeaten streaks in each league."""
    return streaks.longest_unbeaten_streaks(
        filter_by_selection(load_matches(spark, data_dir), league_id), top_n
    )


def ranking_evolution(
    spark: SparkSession, data_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Return final positions by season for ``teams``, defaulting to the teams on each watchlist."""
    if teams is not None:
        return divisions.rank_histories(_standings(spark, data_dir), teams)
    return divisions.watchlist_histories(
        _standings(spark, data_dir), load(spark, data_dir, "team_watchlists")
    )


def division_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each league's top division for every completed season."""
    return divisions.division_cut(
        standings.final_standings(load_matches(spark, data_dir))
    )


def current_top_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-division teams in each league's latest completed season."""
    return divisions.current_top_teams(_standings(spark, data_dir))


def current_top_team_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank histories for the top-division teams in each league's latest completed season."""
    return divisions.current_top_team_histories(_standings(spark, data_dir))


def division_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every promotion to and relegation from a top division."""
    return divisions.division_moves(_standings(spark, data_dir))


def promotions_relegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's promotions to and relegations from the top division."""
    return divisions.promotions_relegations(_standings(spark, data_dir))


def elevator_teams(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return rank histories for the teams with the most promotions and relegations in each league."""
    return divisions.elevator_teams(_standings(spark, data_dir), top_n)


def top_division_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's periods of consecutive seasons in the top division."""
    return divisions.top_division_spells(_standings(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's current Elo rating."""
    return elo.elo_ratings(load_matches(spark, data_dir))


def team_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's all-time rating, adjusted for opponent strength."""
    return strengths.team_strengths(load_matches(spark, data_dir))

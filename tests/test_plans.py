"""Tests for the distributed execution utilities and the query plans that use them."""

import os
import re
from collections import Counter
from itertools import product
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    dense_rank,
    desc,
    input_file_name,
    row_number,
    spark_partition_id,
)

from tests.support import assert_same_rows, fixture, create_matches_df, values
from touchline.operators import cross_tables, features, results, standings
from touchline.operators.selection import filter_by_selection
from touchline.plans import windows
from touchline.plans.components import find_connected_components
from touchline.plans.concurrency import run_concurrently
from touchline.plans.staging import materialize, release, get_staging_dir, staging_scope
from touchline.plans.windows import DistributedWindows, Windows, hot_groups
from touchline.sources.tables import load_matches

WINDOW_CALLS = {
    "sums": lambda windows, df: windows.running(
        df, ["key"], ["id"], {"x": F.sum("x"), "n": row_number()}
    ),
    "ranks": lambda windows, df: windows.running(
        df, ["key"], [desc("period")], {"rank": dense_rank()}
    ),
    "trailing": lambda windows, df: windows.trailing(
        df, ["key"], ["id"], (-5, -1), {"xs": collect_list("x")}
    ),
    "earlier": lambda windows, df: windows.earlier(
        df, ["key"], "period", 3, {"total": F.sum("x")}
    ),
    "overall": lambda windows, df: windows.overall(df, ["key"], {"most": F.max("x")}),
}


def make_skewed_df(spark, n_rows: int):
    """Create a skewed DataFrame in which 80% of rows have a null key."""
    return spark.range(n_rows).selectExpr(
        "id", "if(id % 5 = 0, id % 3, NULL) key", "hash(id) % 9 x", "id % 17 period"
    )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("n_rows", [14, 400])
@pytest.mark.parametrize("call", WINDOW_CALLS)
def test_distributed_windows_match_standard_windows(cramped, call, n_rows):
    df = make_skewed_df(cramped, n_rows)
    assert_same_rows(
        WINDOW_CALLS[call](DistributedWindows(), df), WINDOW_CALLS[call](Windows(), df)
    )


def test_distributed_windows_split_hot_group_across_tasks(cramped):
    windowed_df = WINDOW_CALLS["trailing"](
        DistributedWindows(), make_skewed_df(cramped, 2000)
    )
    # Each window task writes its own file, so rows per file equals rows per task.
    task_counts_df = (
        windowed_df.filter("key IS NULL")
        .withColumn("file", input_file_name())
        .groupBy("file")
        .count()
    )
    assert max(values(task_counts_df, "count")) < (1600 / 2,)


def test_hot_groups_returns_only_oversized_groups(spark, cramped):
    assert values(hot_groups(make_skewed_df(cramped, 400), ["key"])) == [(None,)]
    assert hot_groups(make_skewed_df(cramped, 400), ["period"]) is None
    assert hot_groups(make_skewed_df(spark, 400), ["key"]) is None


def test_connected_components_span_long_chains_but_not_groups(spark):
    chain = [fixture(f"{i:03}", f"{i + 1:03}") for i in range(200)]
    disconnected = [fixture("solo", "solo"), fixture("000", "solo", division=2)]
    teams_df = find_connected_components(
        create_matches_df(spark, chain + disconnected), ["division"]
    )
    assert values(
        teams_df.groupBy("division", "component").count(), "division", "count"
    ) == [(1, 1), (1, 201), (2, 2)]


def test_staging_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with staging_scope():
        (scoped_files,) = run_concurrently(
            spark, [lambda: materialize(outer_df).inputFiles()]
        )
    assert scoped_files and not any(
        os.path.exists(urlparse(file).path) for file in scoped_files
    )
    assert outer_df.count() == 3


def test_release_accepts_only_staged_tables(spark):
    staged_df = materialize(spark.range(3))
    files = staged_df.inputFiles()
    with pytest.raises(KeyError):
        release(spark.read.parquet(*files))
    release(staged_df)
    assert not any(os.path.exists(urlparse(file).path) for file in files)


def test_staging_on_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.configure_mock(
        master="yarn", applicationId="app-1", **{"getCheckpointDir.return_value": None}
    )
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_staging_dir(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_staging_dir(mock_spark) == "hdfs:///shared/touchline-app-1"


def test_feature_plan_has_one_scan_two_shuffles_and_no_joins_or_python_udfs(
    spark, supplied_dir, capsys
):
    operators = extract_operators(
        get_query_plan(
            features.match_features(load_matches(spark, supplied_dir)), capsys
        )
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 2)
    assert not [name for name in operators if "Join" in name or "Python" in name]


def test_features_scan_once_to_detect_skew_and_once_to_compute(
    cramped, awkward_dir, capsys, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        windows, "materialize", lambda df: staged_dfs.append(df) or materialize(df)
    )
    features_df = features.match_features(load_matches(cramped, awkward_dir))
    assert len(staged_dfs) > 10
    assert (
        sum(
            get_query_plan(df, capsys).count("league_matches.parquet")
            for df in [*staged_dfs, features_df]
        )
        == 2
    )


def test_season_features_push_down_league_and_season_filters(
    spark, supplied_dir, capsys
):
    matches_df = load_matches(spark, supplied_dir)
    league_id = (
        matches_df.groupBy("league_id").count().orderBy(desc("count")).first().league_id
    )
    features_df = features.build_features_for_seasons(
        filter_by_selection(matches_df, league_id), ["2021-2022"]
    )
    pushed_filters = re.search(
        "PushedFilters: .*", get_query_plan(features_df, capsys)
    )[0]
    assert f"EqualTo(league_id,{league_id})" in pushed_filters
    assert (
        "In(season, [2016-2017," in pushed_filters and "2015-2016" not in pushed_filters
    )
    assert_same_rows(
        features_df,
        filter_by_selection(
            features.match_features(matches_df), league_id, ["2021-2022"]
        ),
    )


def test_large_team_grid_is_split_across_partitions(cramped):
    teams_df = cramped.range(40).selectExpr(
        "1 league_id", "'s' season", "1 division", "string(id) team"
    )
    cells = (
        cross_tables.build_team_grid(teams_df)
        .select("home_team", "away_team", spark_partition_id())
        .collect()
    )
    assert sorted(cell[:2] for cell in cells) == sorted(
        product(map(str, range(40)), repeat=2)
    )
    assert max(Counter(cell[2] for cell in cells).values()) < len(cells) * 0.7


def test_standings_use_predicate_pushdown_and_column_pruning(
    spark, supplied_dir, capsys
):
    plan = get_query_plan(
        standings.final_standings(load_matches(spark, supplied_dir)), capsys
    )
    assert "Not(EqualTo(season,2021-2022))" in plan
    assert "match_date" not in re.search("ReadSchema: .*", plan)[0]


def test_top_n_limit_is_applied_before_shuffle(spark, supplied_dir, capsys):
    operators = extract_operators(
        get_query_plan(results.biggest_wins(load_matches(spark, supplied_dir)), capsys)
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")

"""Connected components of the fixture graph, with teams as nodes and fixtures as edges."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from touchline.plans.staging import materialize, release


def find_connected_components(fixtures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys``, ``team`` and ``component``, a label shared by all teams connected through fixtures.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration rehashes the nodes and merges
    every node into its lowest-hashed neighbour, so a path of any length contracts in a logarithmic number
    of iterations, and a full round robin in one.
    """
    edges = materialize(_distinct_edges(fixtures, keys, "home_team", "away_team"))
    membership = None
    for iteration in count():
        node_mapping = materialize(_merge_targets(edges, keys, iteration))
        if membership is None:
            membership = node_mapping.withColumnsRenamed(
                {"node": "team", "target": "component"}
            )
        else:
            membership = _relabel_nodes(membership, node_mapping, keys, "component")
        relabeled_edges = _relabel_nodes(
            _relabel_nodes(edges, node_mapping, keys, "a"), node_mapping, keys, "b"
        )
        previous_edges = edges
        edges = materialize(
            _distinct_edges(
                relabeled_edges.filter(col("a") != col("b")), keys, "a", "b"
            )
        )
        release(previous_edges)
        if edges.isEmpty():
            return membership


def _distinct_edges(
    df: DataFrame, keys: Sequence[str], src_col: str, dst_col: str
) -> DataFrame:
    return df.select(
        *keys, least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, keys: Sequence[str], iteration: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest hash in this iteration."""
    endpoints = [
        struct(
            xxhash64(lit(iteration), node_col).alias("order"),
            col(node_col).alias("name"),
        )
        for node_col in ("a", "b")
    ]
    candidates = edges.select(
        *keys, least(*endpoints).alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy(*keys, "node").agg(F.min("offer")["name"].alias("target"))


def _relabel_nodes(
    df: DataFrame, node_mapping: DataFrame, keys: Sequence[str], node_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    joined = df.join(
        node_mapping.withColumnRenamed("node", node_col), [*keys, node_col], "left"
    )
    return joined.withColumn(node_col, coalesce("target", node_col)).drop("target")

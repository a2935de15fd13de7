"""Connected components for graphs whose edge list is too large to materialise."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, min_by, size

from touchline.llm.resources import stage

# 2**64 divided by the golden ratio. It is odd, so multiplying by any of its powers permutes the 64-bit integers.
_PERMUTATION_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(adjacency: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by a representative node.

    ``adjacency`` has a ``node`` column and a ``neighbours`` array. Each task first contracts its local edges to one
    label per node, so the edges of a dense cluster are never shuffled. A node with several labels connects them,
    and those edges form the smaller graph for the next iteration. Each iteration picks labels using a new
    permutation, which shortens long chains by a constant factor.
    """
    levels = []
    while not levels or not adjacency.isEmpty():
        shuffler = np.uint64(
            pow(_PERMUTATION_MULTIPLIER, len(levels) + 1, 2**64)
        ).view(np.int64)
        labelled = adjacency.mapInArrow(
            partial(_label_nodes, shuffler=shuffler),
            "node long, label long, order long",
        )
        level = stage(
            labelled.groupBy("node").agg(
                min_by("label", "order").alias("component"),
                collect_set("label").alias("neighbours"),
            )
        )
        levels.append(level.select("node", "component"))
        adjacency = level.filter(size("neighbours") > 1).select(
            col("component").alias("node"), "neighbours"
        )
    components = levels.pop()
    for level in reversed(levels):
        merged = level.join(components.toDF("component", "merged"), "component", "left")
        components = merged.select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def _label_nodes(
    batches: Iterator[pa.RecordBatch], shuffler: np.int64
) -> Iterator[pa.RecordBatch]:
    """Label the nodes of one partition. Labels are independent of row order, so task retries are deterministic.

    Buffered edges are contracted once they outnumber the nodes seen so far, so memory scales with nodes, not edges.
    """
    node_labels = np.empty((2, 0), np.int64)
    edge_buffer = []
    n_buffered = 0
    for batch in batches:
        nodes = np.repeat(
            batch["node"].to_numpy(), batch["neighbours"].value_lengths().to_numpy()
        )
        edge_buffer.append(np.stack([nodes, batch["neighbours"].flatten().to_numpy()]))
        n_buffered += len(nodes)
        if n_buffered > node_labels.shape[1]:
            node_labels = _contract_edges(
                np.hstack([node_labels, *edge_buffer]), shuffler
            )
            edge_buffer = []
            n_buffered = 0
    nodes, labels = _contract_edges(np.hstack([node_labels, *edge_buffer]), shuffler)
    yield pa.record_batch({"node": nodes, "label": labels, "order": labels * shuffler})


def _contract_edges(endpoints: np.ndarray, shuffler: np.int64) -> np.ndarray:
    """Return one edge from each node to its component's root, the node that comes first in the permuted order."""
    _, first_indexes, inverse = np.unique(
        endpoints.ravel() * shuffler, return_index=True, return_inverse=True
    )
    nodes = endpoints.ravel()[first_indexes]
    edges = inverse.reshape(2, -1)
    parent = np.arange(len(first_indexes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
    return np.stack([nodes, nodes[parent]])

"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2012 and 2014).

The anchors are the codewords of a covering code, so each fingerprint has a ``home`` anchor within the covering radius.
Any fingerprint within the threshold of it is within radius + threshold of that anchor. Indexing each fingerprint by
its home anchor and probing every anchor within that search radius therefore finds all pairs.

A single code over all 64 bits would replicate each fingerprint thousands of times. Instead each half is covered by the
Hamming code, and the threshold is split between them: fingerprints that differ in at most 4 bits differ in at most 2 of
the first half or at most 1 of the second. That gives 2**27 anchors per half and about 188 within the search radius.
"""

from functools import reduce
from itertools import combinations
from operator import xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    size,
    xxhash64,
)

from touchline.llm.resources import get_shuffle_partitions, stage

COVERING_RADIUS = 1
MAX_DISTANCE = 7

_HALF_BITS = 32
_FINGERPRINTS_PER_TILE = 256


def find_similar_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return rows of ``node`` (a ``fingerprint`` value) and its ``neighbours`` within ``max_distance`` bits.

    Every matching pair appears in at least one row. Skewed anchors are salted into tiles of a few hundred
    fingerprints to limit row size, and are probed through a join that Spark can split.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    spark = fingerprints.sparkSession
    nodes = fingerprints.select(col("fingerprint").alias("node")).distinct()
    # The input is small but fans out in the next join, so repartition it across all shuffle partitions first.
    halves = _split_fingerprints(
        nodes.repartition(get_shuffle_partitions(spark), xxhash64("node"))
    )
    # Neighbours are within the search radius of each other's home anchors, so comparing at the lower one is enough.
    probes = (
        halves.join(
            broadcast(_build_anchor_flip_masks(spark, max_distance)),
            ["half", "syndrome"],
        )
        .withColumn("anchor", col("word").bitwiseXOR(col("flips")))
        .filter(col("anchor") <= col("home"))
    )
    node = col("node")
    neighbours = F.filter(
        "residents",
        lambda other: bit_count(node.bitwiseXOR(other)).between(1, max_distance),
    )
    candidates = probes.select("anchor", "node").join(
        _build_anchor_tiles(halves), "anchor"
    )
    return candidates.select("node", neighbours.alias("neighbours")).filter(
        size("neighbours") > 0
    )


def _split_fingerprints(nodes: DataFrame) -> DataFrame:
    """Return one row per fingerprint half: a ``word`` tagged with the half's index, its syndrome and home anchor."""
    halves = array(
        shiftrightunsigned("node", _HALF_BITS),
        col("node").bitwiseAND(2**_HALF_BITS - 1),
    )
    return (
        nodes.select("node", posexplode(halves).alias("half", "bits"))
        .withColumns(
            {
                "word": col("half") * 2**_HALF_BITS + col("bits"),
                "syndrome": _syndrome(col("bits")),
            }
        )
        .withColumn(
            "home", expr("IF(syndrome = 0, word, word ^ shiftleft(1L, syndrome))")
        )
    )


def _syndrome(bits: Column) -> Column:
    """Return the XOR of the set bit positions: 0 for a codeword, otherwise the position of the bit to flip."""
    masks = {
        check: sum(1 << bit for bit in range(_HALF_BITS) if bit & check)
        for check in (1, 2, 4, 8, 16)
    }
    return sum(
        bit_count(bits.bitwiseAND(mask)) % 2 * check for check, mask in masks.items()
    )


def _build_anchor_flip_masks(spark: SparkSession, max_distance: int) -> DataFrame:
    """Build all XOR masks within the search radius that yield a codeword, by half and syndrome (max 83,000 rows)."""
    flip_masks = [
        {
            "half": half,
            "syndrome": reduce(xor, flipped_bits, 0),
            "flips": sum(1 << bit for bit in flipped_bits),
        }
        for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2])
        if threshold >= 0
        for n_flips in range(COVERING_RADIUS + threshold + 1)
        for flipped_bits in combinations(range(_HALF_BITS), n_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(flip_masks))


def _build_anchor_tiles(halves: DataFrame) -> DataFrame:
    anchor_index = halves.select(col("home").alias("anchor"), "node")
    tile_counts = anchor_index.groupBy("anchor").agg(
        ceil(count("*") / _FINGERPRINTS_PER_TILE).alias("tiles")
    )
    salt = pmod(xxhash64("node"), coalesce("tiles", lit(1)))
    return (
        anchor_index.join(stage(tile_counts.filter(col("tiles") > 1)), "anchor", "left")
        .groupBy("anchor", salt.alias("tile"))
        .agg(collect_list("node").alias("residents"))
    )

"""Verify SimHash clusters against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    lower_ascii,
    numbered,
    make_edge_case_documents,
    generate_text,
    load_supplied_documents,
    split_words,
)
from tests.support import create_df
from touchline.llm import queries
from touchline.llm.anchors import find_similar_fingerprints
from touchline.llm.components import connected_components
from touchline.llm.simhash import drop_near_duplicates, cluster_near_duplicates


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return set(components.values())


def reference_clusters(rows: list[dict]) -> list[tuple]:
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assignments = []
    for component in reference_components(range(len(rows)), edges):
        min_doc_id = min(
            {rows[member]["doc_id"] for member in component} - {None}, default=None
        )
        assignments += [
            (rows[member]["doc_id"], fingerprints[member], min_doc_id)
            for member in component
        ]
    return assignments


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_near_duplicates() -> list[dict]:
    variants = [
        f"{generate_text(base, 150)} {generate_text(100 + edit, edit % 4)}"
        for base in range(3)
        for edit in range(25)
    ]
    return (
        numbered(
            [*variants, variants[0].upper(), "One two", "one  TWO", "one two three"]
        )
        + make_edge_case_documents()
    )


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicates()
    expected = Counter(
        (doc_id, signed(value), component)
        for doc_id, value, component in reference_clusters(rows)
    )
    assert (
        to_multiset(
            cluster_near_duplicates(create_corpus_df(spark, rows)),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )
    assert len({value for _, value, component in expected if component == 0}) > 3


def test_query_matches_brute_force(spark, supplied_dir):
    clusters = reference_clusters(load_supplied_documents(supplied_dir))
    expected = Counter(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in clusters
    )
    assert (
        to_multiset(
            queries.simhash_components(spark, supplied_dir),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicates()
    documents_df = create_corpus_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    id_counts = to_multiset(deduplicated_df, "doc_id")
    assert {doc_id for doc_id, in id_counts} == {
        component for _, _, component in reference_clusters(rows)
    }
    assert {key: count for key, count in id_counts.items() if count > 1} == {
        (9006,): 2,
        (None,): 2,
    }


@pytest.mark.parametrize("max_distance", [0, 3, 4, 5])
def test_anchors_find_all_pairs_within_hamming_distance(spark, max_distance):
    rng, fingerprints = random.Random(1), set()
    for _ in range(400):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))),
        }
    shared_prefix = rng.getrandbits(32) << 32
    fingerprints |= {shared_prefix | rng.getrandbits(14) for _ in range(700)}
    fingerprints_df = create_df(
        spark,
        "fingerprint bigint",
        ({"fingerprint": signed(value)} for value in fingerprints),
    )
    adjacency = find_similar_fingerprints(fingerprints_df, max_distance).collect()
    actual_pairs = {
        frozenset([node, neighbour])
        for node, neighbours in adjacency
        for neighbour in neighbours
    }
    expected_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= max_distance
    ]
    assert actual_pairs == {frozenset(map(signed, pair)) for pair in expected_pairs}


def test_connected_components_merge_long_chains_across_partitions(scattered):
    rng = random.Random(2)
    edges = [
        *pairwise(range(1500)),
        *((-1, leaf) for leaf in range(-300, -1)),
        (5000, 5001),
    ]
    rng.shuffle(edges)
    adjacency_df = create_df(
        scattered,
        "node bigint, neighbours array<bigint>",
        ({"node": a, "neighbours": [b]} for a, b in edges),
    )
    actual = connected_components(adjacency_df).collect()
    assert len(actual) == 1802
    assert reference_components([node for node, _ in actual], actual) == {
        frozenset(range(1500)),
        frozenset(range(-300, 0)),
        frozenset([5000, 5001]),
    }


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_corpus_df(spark, [])).count() == 0

"""Tests that source mixing meets its targets by deterministically sampling whole documents."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    to_multiset,
    create_corpus_df,
    document,
    make_edge_case_documents,
    generate_text,
    load_supplied_documents,
    split_words,
)
from touchline.llm import queries
from touchline.llm.knapsack import fit_budget
from touchline.llm.mixing import mix, plan_mixture, assign_cyclic_weights


def reference_targets(sizes: dict, weights: dict, budget_share: Fraction) -> dict:
    targets, budget, pending = {}, budget_share * sum(sizes.values()), set(sizes)
    while pending:
        allocations = {
            source: budget * weights[source] / sum(map(weights.get, pending))
            for source in pending
        }
        capped = {
            source: 2 * sizes[source]
            for source in pending
            if allocations[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, budget, pending = (
            targets | capped,
            budget - sum(capped.values()),
            pending - capped.keys(),
        )
    return targets


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 6), max_size=4), st.floats(0, 1)
)
def test_knapsack_finds_nearest_sum(histogram, budget_share):
    lengths = np.array(list(histogram), int)
    counts = np.array(list(histogram.values()), int)
    budget = int(budget_share * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    choices = product(*(range(count + 1) for count in counts))
    assert ((0 <= selected) & (selected <= counts)).all()
    assert abs(selected @ lengths - budget) == min(
        abs(np.array(choice, int) @ lengths - budget) for choice in choices
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_001)
    counts = 10**10 // lengths
    budget = int(0.37 * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert selected @ lengths == budget
    assert np.allclose(selected / counts, 0.37, atol=0.001)


def test_query_minimizes_deviation_from_targets(spark, supplied_dir):
    rows = load_supplied_documents(supplied_dir)
    sizes = defaultdict(list)
    for row in rows:
        sizes[row["source"]].append(len(split_words(row["text"])))
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    targets = reference_targets(
        totals, dict(zip(sorted(totals), cycle([3, 1, 2]))), Fraction(3, 2)
    )
    plan = {
        row.doc_id: row for row in queries.source_mixture(spark, supplied_dir).collect()
    }
    sampled_words = Counter()
    for row in rows:
        plan_row, size = plan[row["doc_id"]], len(split_words(row["text"]))
        assert (plan_row.size, plan_row.source_size) == (size, totals[row["source"]])
        assert plan_row.target == pytest.approx(float(targets[row["source"]]))
        assert plan_row.taken in (0, size, 2 * size)
        sampled_words[row["source"]] += plan_row.taken
    for source, target in targets.items():
        reachable_sums = {target // totals[source] * totals[source]}
        for size in sizes[source]:
            reachable_sums |= {total + size for total in reachable_sums}
        assert (
            abs(sampled_words[source] - target)
            <= min(abs(total - target) for total in reachable_sums) + 1
        )


def test_sampling_equal_size_documents_depends_on_seed_not_partitioning(spark):
    docs_df = create_corpus_df(
        spark, [document(doc_id, generate_text(doc_id, 10)) for doc_id in range(900)]
    )

    def sample_ids(df, seed: int) -> set[int]:
        return {
            row.doc_id
            for row in plan_mixture(df, {"web": 1}, 0.4, seed=seed).collect()
            if row.copies
        }

    baseline_ids = sample_ids(docs_df, 1)
    assert len(baseline_ids) == 360
    assert (
        sample_ids(docs_df.repartition(5), 1) == baseline_ids != sample_ids(docs_df, 2)
    )


def test_edge_case_rows_are_mixed_as_planned(spark):
    docs_df = create_corpus_df(spark, make_edge_case_documents())
    weights = {"web": 5, None: 1, "absent": 9}
    plan = plan_mixture(docs_df, weights, 1.5).collect()
    mixed_df = mix(docs_df, weights, 1.5)
    assert len(plan) == len(make_edge_case_documents()) - 1
    assert {row.copies for row in plan if row.source == "other" or not row.size} == {0}
    assert {row.copies for row in plan if row.source == "web" and row.size} == {2}
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id", "source") == Counter(
        (r.doc_id, r.source) for r in plan for _ in range(r.copies)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(scattered):
    sources = [
        *sorted(
            ["Z", "a", "é", "\uffff", "\U0001f600", "", *(f"s{i}" for i in range(40))]
        ),
        None,
    ]
    docs_df = create_corpus_df(
        scattered, [document(1, "word", source) for source in reversed(sources)]
    )
    assert dict(assign_cyclic_weights(docs_df, [3, 1, 2]).collect()) == dict(
        zip(sources, cycle([3, 1, 2]))
    )


def test_empty_input_returns_empty_plan(spark):
    assert plan_mixture(create_corpus_df(spark, []), {"web": 1}).count() == 0

"""Choose how many documents of each length to select so that their total length fits a budget."""

import numpy as np

# Maximum portion of the budget solved by dynamic programming, whose table has one cell per possible sum.
EXACT_BUDGET = 32_768


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents to select per length, given positive ``lengths`` and their available ``counts``.

    Any budget above ``EXACT_BUDGET`` is allocated proportionally, which preserves the length distribution and keeps
    the DP table small. A bounded knapsack then gets as close as possible to the remaining budget.
    """
    allocated = _allocate_proportionally(
        lengths, counts, max(0, budget - EXACT_BUDGET), rng
    )
    return allocated + _solve_subset_sum(
        lengths, counts - allocated, budget - int(allocated @ lengths), rng
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Round proportional quotas down, then round up in random order, weighted by remainder, while the budget allows."""
    remainders, integer_parts = np.modf(counts * (budget / max(1, counts @ lengths)))
    selected_counts = integer_parts.astype(np.int64)
    candidates = np.flatnonzero(remainders)
    ranked = candidates[
        np.argsort(rng.random(len(candidates)) / remainders[candidates])
    ]
    selected_counts[
        ranked[np.cumsum(lengths[ranked]) <= budget - selected_counts @ lengths]
    ] += 1
    return selected_counts


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum as a 0/1 knapsack by splitting each count into bundles of 1, 2, 4, ... documents."""
    reachable = np.arange(2 * budget + 1) == 0
    backpointers = np.zeros((len(reachable), 2), np.int64)
    for length_index in rng.permutation(len(lengths)):
        available, size = int(counts[length_index]), 1
        while available and not reachable[budget]:
            size = min(size, available)
            weight = size * int(lengths[length_index])
            new_sums = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_sums], backpointers[new_sums] = True, (length_index, size)
            available, size = available - size, 2 * size
    sums = np.flatnonzero(reachable)
    remaining = sums[np.argmin(np.abs(sums - budget))]
    selected_counts = np.zeros_like(counts)
    while remaining:
        length_index, size = backpointers[remaining]
        selected_counts[length_index] += size
        remaining -= size * lengths[length_index]
    return selected_counts

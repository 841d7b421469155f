"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size share one bin. The linear program covers a histogram
of sizes with as few bins as possible. It starts from a few patterns, and a knapsack subproblem over
the dual prices generates the pattern that improves it most. The running time depends only on the
capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np

# Relative optimality gap at which the linear program is considered solved.
TOLERANCE = 1e-4

# Guards against cycling on degenerate programs. Every intermediate basis is a feasible plan.
MAX_PIVOTS_PER_SIZE = 100

_EPSILON = 1e-9

Pattern = tuple[int, ...]


def find_best_pattern(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack and return item counts per size. `sizes` must be ascending."""
    # Skip dominated items, where a smaller item is worth at least as much.
    undominated = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices))[:-1]
    )
    value_by_size = np.zeros(capacity + 1)
    item_by_size = np.full(capacity + 1, -1)
    value_by_size[sizes[undominated]], item_by_size[sizes[undominated]] = (
        prices[undominated],
        undominated,
    )
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, int)
    for free_capacity in range(1, capacity + 1):
        candidate_values = (
            best_value[:free_capacity] + value_by_size[free_capacity:0:-1]
        )
        remainder = candidate_values.argmax()
        best_value[free_capacity], last_size[free_capacity] = (
            candidate_values[remainder],
            free_capacity - remainder,
        )
    counts = np.zeros(len(sizes), int)
    free_capacity = capacity
    while free_capacity:
        if item_by_size[last_size[free_capacity]] >= 0:
            counts[item_by_size[last_size[free_capacity]]] += 1
        free_capacity -= last_size[free_capacity]
    return counts


def solve_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns, one per row, and the fractional bin counts that meet the demands exactly.

    Solves the LP relaxation by the revised simplex method, with a knapsack as the pricing step.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / patterns.diagonal())
    bin_counts = basis_inverse @ demands
    lower_bound = sizes @ demands / capacity
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        prices = basis_inverse.sum(axis=0)
        entering = find_best_pattern(sizes, prices, capacity)
        # Scaling the dual prices so that no pattern is worth over one bin gives a lower bound.
        lower_bound = max(lower_bound, bin_counts.sum() / max(prices @ entering, 1))
        if bin_counts.sum() <= lower_bound * (1 + TOLERANCE):
            break
        direction = basis_inverse @ entering
        candidate_rows = np.flatnonzero(direction > _EPSILON)
        leaving = candidate_rows[
            np.argmin(
                (bin_counts[candidate_rows] + _EPSILON) / direction[candidate_rows]
            )
        ]
        step = bin_counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts[leaving], basis_inverse[leaving], patterns[leaving] = (
            step,
            pivot_row,
            entering,
        )
    return patterns, bin_counts


def plan_bins(histogram: Mapping[int, int], capacity: int) -> Counter[Pattern]:
    """Return the number of bins per pattern such that every item is packed exactly once.

    `histogram` maps sizes from 1 to `capacity` to item counts. Each returned pattern lists the
    sizes in one bin. The fractional solution is rounded down, which leaves less than one bin's
    worth of items per size, and those are packed greedily, largest first.
    """
    plan: Counter[Pattern] = Counter()
    if not histogram:
        return plan
    sizes, remaining = np.array(sorted(histogram.items())).T
    if sizes[0] < 1 or sizes[-1] > capacity:
        raise ValueError(f"sizes must be between 1 and {capacity}")

    def fill_bins(counts: np.ndarray, max_bins: int) -> None:
        in_pattern = counts > 0
        num_bins = min(
            max_bins, int((remaining[in_pattern] // counts[in_pattern]).min())
        )
        remaining[:] -= num_bins * counts
        plan[tuple(np.repeat(sizes, counts)[::-1].tolist())] += num_bins

    for counts, num_bins in zip(
        *solve_relaxation(sizes, remaining.astype(float), capacity), strict=True
    ):
        fill_bins(counts, int(num_bins + 1e-6))
    while remaining.any():
        counts, free_capacity = np.zeros_like(remaining), capacity
        for item in np.flatnonzero(remaining)[::-1]:
            counts[item] = min(remaining[item], free_capacity // sizes[item])
            free_capacity -= counts[item] * sizes[item]
        fill_bins(counts, int(remaining.max()))
    return +plan

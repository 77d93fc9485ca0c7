"""Plan sequence packing from a length histogram using column generation.

See Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961). A
*pattern* gives the number of items of each size packed into one sequence. Runtime depends on the
capacity and the number of sizes, not on the number of items.
"""

from collections import Counter

import numpy as np

# Stop once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 1e-3
# Cap pivots per size to cut off slow convergence. Every basis is feasible, so no items are lost.
_PIVOTS_PER_SIZE = 20
_EPSILON = 1e-9


def choose_size_classes(
    lengths: np.ndarray, counts: np.ndarray, max_sizes: int
) -> np.ndarray:
    """Greedily pick up to `max_sizes` size classes from ascending `lengths` to keep padding low."""
    sizes, counts = lengths, counts.copy()
    while len(sizes) > max_sizes:
        merge_index = np.argmin(np.diff(sizes) * counts[:-1])
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return sizes


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem by dynamic programming over used capacity."""
    best_values = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    for index, (size, price) in enumerate(
        zip(sizes.tolist(), prices.tolist(), strict=True)
    ):
        if price <= best_values[size] + _EPSILON:
            continue
        while size <= capacity:
            candidate_values = best_values[:-size] + price
            last_added[size:][candidate_values > best_values[size:]] = index
            np.maximum(best_values[size:], candidate_values, out=best_values[size:])
            size, price = 2 * size, 2 * price
    pattern = np.zeros_like(sizes)
    free_capacity = capacity
    while last_added[free_capacity] >= 0:
        pattern[last_added[free_capacity]] += 1
        free_capacity -= sizes[last_added[free_capacity]]
    return pattern


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and their fractional usage, using revised simplex with column generation."""
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    usage = basis_inverse @ demand
    lower_bound = sizes @ demand / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        entering = solve_knapsack(sizes, dual_prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (dual_prices @ entering))
        if usage.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = basis_inverse @ entering
        candidates = np.flatnonzero(direction > _EPSILON**0.5)
        leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, entering
        usage = np.maximum(basis_inverse @ demand, 0)
    return patterns, usage


def _build_greedy_pattern(
    sizes: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    free_capacity = capacity
    for index in np.flatnonzero(remaining)[::-1]:
        pattern[index] = min(remaining[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Counter[tuple[int, ...]]:
    """Return the number of sequences to pack with each pattern to meet the demand exactly.

    The LP solution is rounded down, and the few remaining items are packed longest first.
    """
    plan, remaining = Counter(), demand.copy()

    def apply_pattern(pattern: np.ndarray, max_count: float) -> None:
        in_pattern = pattern > 0
        count = int(min(max_count, *remaining[in_pattern] // pattern[in_pattern]))
        remaining[in_pattern] -= count * pattern[in_pattern]
        plan[tuple(pattern.tolist())] += count

    for pattern, usage in zip(
        *solve_lp_relaxation(sizes, demand, capacity), strict=True
    ):
        apply_pattern(pattern, usage + _EPSILON**0.5)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(sizes, remaining, capacity), np.inf)
    return +plan

"""Plan sequence packing from a histogram of chunk lengths as a cutting-stock problem (Gilmore and Gomory, 1961).

The problem has one constraint per length, so its size depends on the sequence capacity, not on the corpus size.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

Pattern = Counter[int]  # Number of chunks of each length in one sequence.

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 256


def plan_patterns(
    demand: dict[int, int], capacity: int, max_pivots: int = 1500
) -> list[tuple[Pattern, int]]:
    """Return (pattern, sequence count) pairs that pack exactly `demand[length]` chunks of each length.

    The LP solution is rounded down, and the few remaining chunks are packed greedily.
    """
    remaining, plan = Counter(demand), []

    def add_pattern(pattern: Pattern, max_sequences: float) -> None:
        n_sequences = int(
            min(
                max_sequences,
                *(remaining[length] // count for length, count in pattern.items())
            )
        )
        if n_sequences > 0:
            plan.append((pattern, n_sequences))
            remaining.subtract(
                {length: count * n_sequences for length, count in pattern.items()}
            )

    for pattern, n_sequences in solve_relaxation(demand, capacity, max_pivots):
        add_pattern(pattern, n_sequences + _EPSILON)
    while any(remaining.values()):
        add_pattern(_find_fullest_pattern(+remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    demand: dict[int, int], capacity: int, max_pivots: int
) -> list[tuple[Pattern, float]]:
    """Minimise the fractional number of sequences using the revised simplex method with column generation.

    Stops at a proven lower bound, or after `max_pivots` because convergence is very slow near the optimum.
    The solution is feasible after every pivot.
    """
    if not demand:
        return []
    lengths = np.array(sorted(demand))
    length_to_row = {length: row for row, length in enumerate(lengths.tolist())}
    demand_vector = np.array([demand[length] for length in length_to_row], float)
    initial_basis = _build_first_fit_basis(lengths, demand_vector, capacity)
    basis_inverse = np.eye(len(lengths))

    def compute_direction(pattern: Pattern) -> np.ndarray:
        return sum(
            basis_inverse[:, length_to_row[length]] * count
            for length, count in pattern.items()
        )

    # Invert the initial basis column by column, because a threaded LAPACK call can deadlock after a fork.
    for exhausted_length, pattern in initial_basis.items():
        _exchange(
            basis_inverse, compute_direction(pattern), length_to_row[exhausted_length]
        )
    basis = [initial_basis[length] for length in length_to_row]
    solution, dual_prices = np.maximum(
        (basis_inverse * demand_vector).sum(axis=1), 0
    ), basis_inverse.sum(axis=0)
    lower_bound = demand_vector @ lengths / capacity
    n_pivots = 0

    while solution.sum() > lower_bound * (1 + 2 * _EPSILON) and n_pivots < max_pivots:
        best_value, columns = price_columns(lengths, dual_prices, capacity)
        lower_bound = max(
            lower_bound, np.maximum(dual_prices, 0) @ demand_vector / best_value
        )
        n_pivots += 1
        for pattern in columns:
            reduced_cost = 1 - sum(
                dual_prices[length_to_row[length]] * count
                for length, count in pattern.items()
            )
            if reduced_cost < -_EPSILON:
                leaving_row = _pivot(
                    basis_inverse, solution, compute_direction(pattern)
                )
                basis[leaving_row] = pattern
                dual_prices += reduced_cost * basis_inverse[leaving_row]
                n_pivots += 1
    return list(zip(basis, solution.tolist()))


def price_columns(
    lengths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[float, Iterator[Pattern]]:
    """Solve the knapsack pricing problem and return the maximum pattern value and the top patterns, best first."""
    values = np.zeros(capacity + 1)
    values[lengths] = np.maximum(dual_prices, 0)
    best_values = np.zeros(capacity + 1)
    last_length = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        candidates = best_values[:size] + values[size:0:-1]
        prefix_size = int(candidates.argmax())
        best_values[size], last_length[size] = (
            candidates[prefix_size],
            size - prefix_size,
        )

    def build_best_pattern_with(length: int) -> Pattern:
        pattern = Counter([length])
        free_capacity = capacity - length
        while free_capacity:
            if values[last_length[free_capacity]]:
                pattern[last_length[free_capacity]] += 1
            free_capacity -= last_length[free_capacity]
        return pattern

    top_indices = np.argsort(
        -(dual_prices + best_values[capacity - lengths]), kind="stable"
    )[:_COLUMNS_PER_PRICING]
    return best_values[capacity], map(
        build_best_pattern_with, lengths[top_indices].tolist()
    )


def _pivot(
    basis_inverse: np.ndarray, solution: np.ndarray, direction: np.ndarray
) -> int:
    """Pivot a column into the basis in place and return the index of the leaving row."""
    candidate_rows = np.flatnonzero(direction > _EPSILON)
    leaving_row = candidate_rows[
        ((solution[candidate_rows] + _EPSILON) / direction[candidate_rows]).argmin()
    ]
    step = solution[leaving_row] / direction[leaving_row]
    np.maximum(solution - step * direction, 0, out=solution)
    solution[leaving_row] = step
    _exchange(basis_inverse, direction, leaving_row)
    return leaving_row


def _exchange(
    basis_inverse: np.ndarray, direction: np.ndarray, leaving_row: int
) -> None:
    pivot_row = basis_inverse[leaving_row] / direction[leaving_row]
    nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inverse[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
    basis_inverse[leaving_row] = pivot_row


def _build_first_fit_basis(
    lengths: np.ndarray, demand_vector: np.ndarray, capacity: int
) -> dict[int, Pattern]:
    """Build a feasible basis by first-fit decreasing, keying each pattern by the length whose demand it exhausts."""
    remaining = dict(zip(lengths[::-1].tolist(), demand_vector[::-1].tolist()))
    basis = {}
    while remaining:
        pattern, free_capacity = Counter(), capacity
        for length in remaining:
            if length <= free_capacity:
                pattern[length], free_capacity = divmod(free_capacity, length)
        n_sequences, exhausted_length = min(
            (remaining[length] / count, length) for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= n_sequences * count
        del remaining[exhausted_length]
        basis[exhausted_length] = pattern
    return basis


def _find_fullest_pattern(remaining: Counter[int], capacity: int) -> Pattern:
    """Find the fullest pattern containing the longest remaining chunk. Bit n of a mask marks a subset sum of n."""
    *other_lengths, longest = [
        length
        for length in sorted(remaining)
        for _ in range(min(remaining[length], capacity // length))
    ]
    sum_masks = [1]
    capacity_mask = (2 << capacity - longest) - 1
    for length in other_lengths:
        sum_masks.append((sum_masks[-1] | sum_masks[-1] << length) & capacity_mask)
    pattern = Counter([longest])
    total = sum_masks.pop().bit_length() - 1
    for length, previous_mask in zip(reversed(other_lengths), reversed(sum_masks)):
        if length <= total and previous_mask >> total - length & 1:
            pattern[length] += 1
            total -= length
    return pattern

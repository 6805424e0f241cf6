"""Cutting-stock solver based on Gilmore and Gomory's column generation (1961).

Given the demand for each piece length, it finds *patterns* (combinations of lengths packed into one sequence)
and their usage counts. The linear program (LP) has a row per length and a column per pattern. It is solved
over the patterns generated so far, and a knapsack over its dual prices finds patterns that would improve it.
Time and memory depend only on the capacity, not on the number of pieces.

The LP is highly degenerate, which stalls the simplex method. An interior-point method is unaffected, and its
well-centred dual prices converge in a few iterations (Gondzio, González-Brevis and Munari, 2013).
"""

import itertools
from collections import Counter
from collections.abc import Mapping, Sequence

import numpy as np

# Piece lengths in descending order.
Pattern = tuple[int, ...]

TOLERANCE = 1e-4

_MAX_NEWTON_STEPS = 500


def choose_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = TOLERANCE
) -> Counter[Pattern]:
    """Return patterns and usage counts that cover exactly ``demand[length]`` pieces of each length.

    The counts from :func:`fractional_patterns` are rounded down, then up where the remaining demand allows.
    The few remaining pieces are packed greedily.
    """
    usage = fractional_patterns(demand, capacity, tolerance)
    remaining = _demand_to_array(demand, capacity)
    pattern_counts = Counter()
    for pattern, count in usage.items():
        pattern_counts[pattern] += _take(remaining, pattern, int(count))
    for pattern in sorted(usage, key=lambda pattern: usage[pattern] % 1, reverse=True):
        pattern_counts[pattern] += _take(remaining, pattern, round(usage[pattern] % 1))
    return pattern_counts + _pack_greedily(remaining)


def fractional_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = TOLERANCE
) -> dict[Pattern, float]:
    """Solve the LP relaxation, allowing a gap of one sequence or ``tolerance`` of the total, whichever is larger.

    Column generation stops when the objective is within that gap of a lower bound, or when two iterations
    improve it by no more than that gap.
    """
    demand_counts = _demand_to_array(demand, capacity)
    lengths = np.flatnonzero(demand_counts).tolist()
    if not lengths:
        return {}
    pattern_pool = {
        *_pack_greedily(demand_counts.copy()),
        *((length,) for length in lengths),
    }
    lower_bound = demand_counts @ (np.arange(capacity + 1) / capacity)
    max_gap = max(1.0, tolerance * lower_bound)
    objectives = [np.inf, np.inf]
    while True:
        patterns = sorted(pattern_pool)
        usage, prices = _solve_lp(patterns, demand_counts, max_gap / 4)
        best_patterns = _solve_pricing_problem(prices, lengths)
        # Farley's bound: the prices are dual feasible once scaled so that no pattern's value exceeds one sequence.
        lower_bound = max(
            lower_bound, demand_counts @ prices.clip(0) / max(best_patterns.values())
        )
        new_patterns = {
            pattern for pattern, value in best_patterns.items() if value > 1
        } - pattern_pool
        objectives.append(usage.sum())
        if (
            min(objectives[-1] - lower_bound, objectives[-3] - objectives[-1])
            <= max_gap
            or not new_patterns
        ):
            return dict(zip(patterns, usage.tolist()))
        pattern_pool |= new_patterns


def _solve_lp(
    patterns: Sequence[Pattern], demand_counts: np.ndarray, precision: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum pattern usage that meets demand and each length's price, by primal-dual path following."""
    lengths = np.flatnonzero(demand_counts)
    matrix = _PatternMatrix(patterns, lengths)
    scale = demand_counts[lengths].mean()
    scaled_demand = demand_counts[lengths] / scale
    prices = lengths / (2 * len(demand_counts))
    usage = np.ones(len(patterns))
    slack = 1 - matrix.worth(prices)
    centring = 0.5
    for _ in range(_MAX_NEWTON_STEPS):
        if (
            scale
            * max(usage @ slack, np.abs(scaled_demand - matrix.supply(usage)).sum())
            <= precision
        ):
            return scale * usage, np.bincount(lengths, prices, len(demand_counts))
        target_usage = centring * (usage @ slack) / len(usage) / slack
        price_step = np.linalg.solve(
            matrix.normal(usage / slack), scaled_demand - matrix.supply(target_usage)
        )
        slack_step = -matrix.worth(price_step)
        usage_step = target_usage - usage - usage / slack * slack_step
        alpha_primal = _step_size(usage, usage_step)
        alpha_dual = _step_size(slack, slack_step)
        usage = usage + alpha_primal * usage_step
        slack = slack + alpha_dual * slack_step
        prices = prices + alpha_dual * price_step
        centring = np.clip((1 - min(alpha_primal, alpha_dual)) ** 2, 0.05, 0.5)
    raise ArithmeticError("the cutting-stock program did not converge")


class _PatternMatrix:
    """Sparse constraint matrix of piece counts, with a row per length and a column per pattern."""

    def __init__(self, patterns: Sequence[Pattern], lengths: np.ndarray):
        self._size = len(lengths)
        row_by_length = {length: row for row, length in enumerate(lengths.tolist())}
        entries, pairs = [], []
        for column, pattern in enumerate(patterns):
            column_entries = [
                (row_by_length[length], column, count)
                for length, count in Counter(pattern).items()
            ]
            pairs += itertools.product(
                range(len(entries), len(entries) + len(column_entries)), repeat=2
            )
            entries += column_entries
        self._rows, self._columns, self._counts = np.array(entries).T
        self._first, self._second = np.array(pairs).T

    def supply(self, usage: np.ndarray) -> np.ndarray:
        return np.bincount(self._rows, self._counts * usage[self._columns])

    def worth(self, prices: np.ndarray) -> np.ndarray:
        return np.bincount(self._columns, self._counts * prices[self._rows])

    def normal(self, weights: np.ndarray) -> np.ndarray:
        """Return the normal matrix ``A @ diag(weights) @ A.T``, slightly regularised to keep it invertible."""
        flat_indices = self._rows[self._first] * self._size + self._rows[self._second]
        terms = (
            self._counts[self._first]
            * self._counts[self._second]
            * weights[self._columns[self._first]]
        )
        product = np.bincount(flat_indices, terms, self._size**2)
        product[:: self._size + 1] *= 1 + 1e-13
        return product.reshape(self._size, self._size)


def _step_size(values: np.ndarray, step: np.ndarray) -> float:
    """Return the largest fraction of ``step`` that keeps all ``values`` positive with a safety margin."""
    return 0.95 / max(0.95, (-step / values).max())


def _solve_pricing_problem(
    prices: np.ndarray, lengths: Sequence[int]
) -> dict[Pattern, float]:
    """Find the highest-value pattern containing each length by solving a single unbounded knapsack."""
    capacity, prices = len(prices) - 1, prices.clip(0)
    values, packings = np.zeros(capacity + 1), [()]
    for space in range(1, capacity + 1):
        candidate_values = values[:space] + prices[space:0:-1]
        remainder = int(candidate_values.argmax())
        values[space] = candidate_values[remainder]
        packings.append(
            (*packings[remainder], space - remainder)
            if prices[space - remainder]
            else packings[remainder]
        )
    return {
        tuple(sorted((length, *packings[capacity - length]), reverse=True)): prices[
            length
        ]
        + values[capacity - length]
        for length in lengths
    }


def _pack_greedily(remaining: np.ndarray) -> Counter[Pattern]:
    """Greedily pack all ``remaining`` demand, consuming it in place.

    Each pattern starts with the longest piece, then adds one or two pieces that fill it exactly, falling back
    to the longest piece that fits.
    """
    pattern_counts = Counter()
    while remaining.any():
        available = remaining.copy()
        selected = []
        space = len(remaining) - 1
        while len(candidates := np.flatnonzero(available[: space + 1])):
            length = candidates[-1]
            if selected and length < space:
                pairs = np.minimum(
                    available[candidates],
                    available[space - candidates] - (2 * candidates == space),
                )
                length = candidates[pairs.argmax()] if pairs.any() else length
            selected.append(int(length))
            available[length] -= 1
            space -= length
        pattern = tuple(sorted(selected, reverse=True))
        pattern_counts[pattern] += _take(remaining, pattern, remaining.max())
    return pattern_counts


def _take(remaining: np.ndarray, pattern: Pattern, max_uses: int) -> int:
    """Subtract ``pattern`` from ``remaining`` in place up to ``max_uses`` times, and return the number of uses."""
    piece_counts = Counter(pattern)
    uses = int(
        min(
            max_uses,
            *(remaining[length] // count for length, count in piece_counts.items()),
        )
    )
    for length, count in piece_counts.items():
        remaining[length] -= uses * count
    return uses


def _demand_to_array(demand: Mapping[int, int], capacity: int) -> np.ndarray:
    if any(length not in range(1, capacity + 1) for length in demand):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return np.array([demand.get(length, 0) for length in range(capacity + 1)], np.int64)

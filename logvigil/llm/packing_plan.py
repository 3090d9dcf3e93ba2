"""Computes a bin-packing plan from a histogram of lengths using the configuration linear program.

A configuration is a multiset of lengths that fits in one sequence. The LP of Gilmore and Gomory
(1961) minimizes the fractional number of configurations needed to cover the histogram. It is solved
by multiplicative weights, as in Young, "Sequential and Parallel Algorithms for Mixed Packing and
Covering" (2001), and then rounded. The cost depends only on the capacity, not on the corpus size.
"""

from collections import Counter

import numpy as np

Configuration = tuple[int, ...]

# Maximum fraction of a length's demand that can be covered in one step.
_STEP_SIZE = 0.03
# A price decays by a factor of exp(_RATE) between zero and full coverage.
_RATE = 2.0
# A configuration is used if its value is at least this fraction of the best value.
_NEAR_BEST_RATIO = 0.98
# Any demand still uncovered after this many steps is handled during rounding.
_MAX_STEPS = 1_500


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration for exactly ``demand[n]`` pieces of length ``n``.

    The capacity is ``len(demand) - 1``. The fractional solution is rounded three ways (down, to
    nearest and up), and the plan with the fewest sequences is returned.
    """
    fractional = solve_configuration_program(demand)
    plans = (_round_solution(fractional, demand, bias) for bias in (0.0, 0.5, 0.99))
    return min(plans, key=Counter.total)


def solve_configuration_program(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional configuration counts that approximately cover the demand.

    Each length has a price, initially the length itself. Each step adds a small amount of the most
    valuable configurations at the current prices, then lowers each price according to the fraction
    of its demand just covered.
    """
    lengths = np.arange(len(demand))
    covered = np.zeros(len(demand))
    solution = Counter()
    for _ in range(_MAX_STEPS):
        is_unmet = covered < demand * (1 - 1e-6)
        if not is_unmet.any():
            break
        prices = lengths * np.exp(-_RATE * covered / np.maximum(demand, 1)) * is_unmet
        columns = _solve_pricing_problem(prices)
        # Weight each column by its first length's demand, then scale to its tightest step limit.
        weights = demand[columns[:, 0]].astype(float)
        load = np.bincount(
            columns.ravel(), np.repeat(weights, columns.shape[1]), len(demand)
        )
        limits = np.minimum(_STEP_SIZE * demand, demand - covered)
        scales = np.divide(
            limits, load, out=np.full(len(demand), np.inf), where=is_unmet & (load > 0)
        )
        increments = weights * scales[columns].min(axis=1)
        covered += np.bincount(
            columns.ravel(), np.repeat(increments, columns.shape[1]), len(demand)
        )
        for column, increment in zip(
            (-np.sort(-columns)).tolist(), increments.tolist()
        ):
            solution[tuple(filter(None, column))] += increment
    return solution


def _solve_pricing_problem(prices: np.ndarray) -> np.ndarray:
    """Return near-optimal configurations as zero-padded rows of lengths.

    A single unbounded knapsack pass finds the optimal packing for every remaining capacity, and
    therefore the best configuration starting with each length.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    reversed_prices = prices[::-1].copy()
    for space in range(1, capacity + 1):
        candidates = best_value[:space] + reversed_prices[capacity - space : capacity]
        remaining = candidates.argmax()
        # A small per-piece penalty breaks ties in favor of fewer, longer pieces.
        best_value[space], choice[space] = (
            max(candidates[remaining] - 1e-9, 0),
            space - remaining,
        )
    first_lengths = np.flatnonzero(prices)
    values = prices[first_lengths] + best_value[capacity - first_lengths]
    first_lengths = first_lengths[values >= _NEAR_BEST_RATIO * values.max()]
    columns = [first_lengths]
    space = capacity - first_lengths
    while space.any():
        next_lengths = choice[space]
        columns.append(next_lengths * (prices[next_lengths] > 0))
        space = space - next_lengths
    return np.column_stack(columns)


def _round_solution(
    fractional: dict[Configuration, float], demand: np.ndarray, bias: float
) -> Counter[Configuration]:
    """Round counts, largest first and capped by remaining demand, then pack the leftover pieces."""
    remaining, plan = demand.tolist(), Counter()
    for configuration, amount in sorted(fractional.items(), key=lambda item: -item[1]):
        if amount + bias < 1:
            break
        required = Counter(configuration)
        count = min(
            int(amount + bias),
            *(remaining[length] // n for length, n in required.items()),
        )
        if count:
            plan[configuration] = count
            for length in configuration:
                remaining[length] -= count
    return best_fit_decreasing(plan, remaining)


def best_fit_decreasing(
    plan: Counter[Configuration], demand: list[int]
) -> Counter[Configuration]:
    """Add pieces to a plan, longest first, placing each in the fullest sequence it fits in."""
    capacity = len(demand) - 1
    bins_by_space = [Counter() for _ in demand]
    for configuration, count in plan.items():
        bins_by_space[capacity - sum(configuration)][configuration] = count
    bins_by_space[capacity][()] = sum(demand)
    for length in range(capacity, 0, -1):
        remaining = demand[length]
        while remaining:
            space = next(
                space for space in range(length, capacity + 1) if bins_by_space[space]
            )
            configuration, available = bins_by_space[space].popitem()
            per_sequence = min(space // length, remaining)
            count = min(available, remaining // per_sequence)
            if count < available:
                bins_by_space[space][configuration] = available - count
            bins_by_space[space - per_sequence * length][
                configuration + (length,) * per_sequence
            ] += count
            remaining -= per_sequence * count
    return Counter(
        {c: count for bins in bins_by_space[:capacity] for c, count in bins.items()}
    )

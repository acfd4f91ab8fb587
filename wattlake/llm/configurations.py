"""Bin packing over a length histogram, using the configuration linear program (LP).

A configuration is one way to fill a sequence. The LP minimises the number of sequences needed to
cover every piece, and therefore the padding. It has too many columns to enumerate, so it is solved
in the dual with multiplicative weights: each length's weight increases while the length is
underused and decreases while it is overused. Pricing uses the knapsack dynamic program (DP) with a
soft maximum, so each pass returns a mixture of all near-optimal configurations. This converges in
tens of steps, where generating one column at a time would take many thousands.

The solution is rounded by sampling configurations from the DP table, then re-solved for the
remaining demand. The last pieces are packed with best-fit decreasing. The cost is quadratic in the
capacity and only logarithmic in the number of pieces.
"""

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np

# The (length, count) pairs in one sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]
# Number of sequences per configuration.
Plan = Counter[Configuration]

# An empty sequence has weight exp(-PADDING_PENALTY) relative to a full one, near the float64 limit.
PADDING_PENALTY = 600
FIRST_STEPS, LATER_STEPS = 80, 15
NUM_SAMPLES = 8_192
_MAX_RATIO = 1e6


class PricingResult(NamedTuple):
    """Total configuration weight per remaining capacity, and the expected usage of each length."""

    fitting: np.ndarray
    usage: np.ndarray


def _padding_weights(capacity: int) -> np.ndarray:
    return np.exp(-PADDING_PENALTY * np.arange(capacity + 1) / capacity)


def solve_pricing(weights: np.ndarray) -> PricingResult:
    """Run the knapsack DP, scoring configurations by the product of piece and padding weights."""
    size = len(weights)
    exact_fill = np.ones(size)
    reversed_weights = weights[::-1].copy()
    for total in range(1, size):
        exact_fill[total] = reversed_weights[size - 1 - total : -1] @ exact_fill[:total]
    padded_fill = np.convolve(exact_fill, _padding_weights(size - 1))[:size]
    complement_weights = np.convolve(exact_fill, padded_fill)[:size]
    return PricingResult(
        padded_fill, weights * (complement_weights[::-1] / padded_fill[-1])
    )


def balance_weights(
    demand: np.ndarray, weights: np.ndarray, steps: int
) -> tuple[np.ndarray, PricingResult]:
    """Apply multiplicative updates to make each length's usage proportional to its demand.

    A step is accepted only if it improves the dual objective; otherwise the step size is reduced.
    """
    lengths = np.arange(len(demand))
    has_demand = demand > 0
    weights, step_size = weights * has_demand, 0.5
    with np.errstate(all="ignore"):
        pricing = solve_pricing(weights)
        for _ in range(steps):
            num_sequences = (demand @ lengths) / (pricing.usage @ lengths)
            ratios = np.where(has_demand, demand / (num_sequences * pricing.usage), 1)
            delta = step_size * np.log(ratios.clip(1 / _MAX_RATIO, _MAX_RATIO))
            trial = solve_pricing(weights * np.exp(delta))
            gain = demand @ delta - num_sequences * np.log(
                trial.fitting[-1] / pricing.fitting[-1]
            )
            if gain > 0 and np.isfinite(trial.usage).all() and trial.usage.any():
                weights, pricing, step_size = (
                    weights * np.exp(delta),
                    trial,
                    min(1.5 * step_size, 1),
                )
            else:
                step_size /= 3
    return weights, pricing


def _sample_configurations(
    weights: np.ndarray,
    pricing: PricingResult,
    num_samples: int,
    rng: np.random.Generator,
) -> list[Configuration]:
    """Sample configurations by weighted backtracking through the DP table; keep the fuller half."""
    capacity = len(weights) - 1
    free_space = np.full(num_samples, capacity)
    pieces = [Counter() for _ in range(num_samples)]
    for remaining in range(capacity, 0, -1):
        if len(active := np.flatnonzero(free_space == remaining)):
            cum_weights = np.cumsum(
                weights[: remaining + 1] * pricing.fitting[remaining::-1]
            )
            draws = rng.random(len(active)) * pricing.fitting[remaining]
            sampled_lengths = np.searchsorted(cum_weights, draws, "right")
            for i, length in zip(active.tolist(), sampled_lengths.tolist()):
                if length <= remaining:
                    pieces[i][length] += 1
                    free_space[i] -= length
    fullest = np.argsort(free_space, kind="stable")[: (num_samples + 1) // 2]
    return [
        tuple(sorted(pieces[i].items(), reverse=True)) for i in fullest if pieces[i]
    ]


def best_fit_decreasing(demand: np.ndarray) -> Plan:
    """Pack pieces longest first into the tightest fit, updating identical sequences as a group."""
    capacity = len(demand) - 1
    groups: list[tuple[int, Configuration, int]] = [(capacity, (), int(demand.sum()))]
    for length in np.flatnonzero(demand)[::-1].tolist():
        unplaced = int(demand[length])
        while unplaced:
            free_space, contents, count = groups.pop(
                bisect.bisect_left(groups, (length,))
            )
            repeats = min(free_space // length, unplaced)
            num_filled = min(count, unplaced // repeats)
            bisect.insort(
                groups,
                (
                    free_space - repeats * length,
                    (*contents, (length, repeats)),
                    num_filled,
                ),
            )
            if num_filled < count:
                bisect.insort(groups, (free_space, contents, count - num_filled))
            unplaced -= num_filled * repeats
    plan: Plan = Counter()
    for _, contents, count in groups:
        plan[contents] += count
    del plan[()]
    return plan


def _sequence_lower_bound(demand: np.ndarray) -> int:
    """Return the number of sequences needed if pieces could be split at any position."""
    return -(-int(demand @ np.arange(len(demand))) // (len(demand) - 1))


def plan_sequences(histogram: dict[int, int], capacity: int, seed: int = 0) -> Plan:
    """Return a packing plan that exactly covers the histogram for lengths 1 to ``capacity``."""
    rng = np.random.default_rng(seed)
    demand = np.array([histogram.get(length, 0) for length in range(capacity + 1)])
    weights = demand / max(demand.sum(), 1)
    steps = FIRST_STEPS
    partial_plan: Plan = Counter()
    best_plan: Plan = Counter()
    while demand.any():
        weights, pricing = balance_weights(demand, weights, steps)
        min_sequences = _sequence_lower_bound(demand)
        prev_total = partial_plan.total()
        steps = LATER_STEPS
        for configuration in _sample_configurations(
            weights, pricing, min(min_sequences, NUM_SAMPLES), rng
        ):
            available = min(
                int(demand[length]) // repeats for length, repeats in configuration
            )
            if count := min(available, max(min_sequences // NUM_SAMPLES, 1)):
                partial_plan[configuration] += count
                for length, repeats in configuration:
                    demand[length] -= count * repeats
        candidate_plan = partial_plan + best_fit_decreasing(demand)
        if not best_plan or candidate_plan.total() <= best_plan.total():
            best_plan = candidate_plan
        if (
            partial_plan.total() == prev_total
            or best_plan.total() <= partial_plan.total() + _sequence_lower_bound(demand)
        ):
            break
    return best_plan

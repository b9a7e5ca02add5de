"""Compute sequence packing patterns and their repeat counts from a histogram of chunk lengths.

Uses non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Runtime and memory depend on the sequence capacity, not on
the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

MAX_CAPACITY = 8192
FIT_ROUNDS = 40
STEPS_PER_ROUND = 100
TOLERANCE = 0.01
ROUND_UP_THRESHOLDS = (0.1, 0.3, 0.5, 0.7, 0.9)

# Each entry is (chunk lengths packed into one sequence, number of sequences with that pattern).
PackingPlan = list[tuple[tuple[int, ...], int]]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Pack exactly ``histogram[n]`` chunks of each length n; the last index is the capacity.

    Fits the patterns, rounds their repeat counts and packs the remaining chunks by best fit.
    Tries several rounding thresholds and returns the plan with the fewest sequences.
    """
    patterns, repeats = fit_repeats(enumerate_exact_patterns(histogram), histogram)
    plans = []
    for threshold in ROUND_UP_THRESHOLDS:
        rounded_plan, remaining = round_repeats(patterns, repeats, histogram, threshold)
        plans.append(rounded_plan + pack_best_fit(remaining))
    return min(plans, key=count_sequences)


def count_sequences(plan: PackingPlan) -> int:
    """Return the total number of sequences in the plan."""
    return sum(repeats for _, repeats in plan)


def enumerate_exact_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return every combination of up to three observed lengths that fills a sequence exactly.

    Each column holds one pattern's lengths in descending order, with 0 for unused slots.
    """
    capacity = len(histogram) - 1
    is_available = np.append(True, histogram[1:] > 0)
    patterns = [np.empty((3, 0), np.int64)]
    for longest in np.flatnonzero(histogram):
        free_space = capacity - longest
        middle = np.arange((free_space + 1) // 2, min(longest, free_space) + 1)
        middle = middle[is_available[middle] & is_available[free_space - middle]]
        patterns.append(
            np.stack([np.full_like(middle, longest), middle, free_space - middle])
        )
    return np.concatenate(patterns, axis=1)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the histogram by non-negative least squares; return the active patterns and their repeats.

    Each length's error is weighted by its token count, since long chunks are harder to pack later.
    Each round adds the highest-gain patterns to the active set, refits that set and drops those
    that reach zero. This keeps the solution sparse enough to round.
    """
    weights = np.linspace(0, 1, len(histogram))
    norms = weights[patterns].sum(axis=0)
    repeats = np.zeros(patterns.shape[1])
    for _ in range(FIT_ROUNDS):
        active = repeats > 0
        residual = histogram - _compute_demand(
            patterns[:, active], repeats[active], len(histogram)
        )
        gain = (weights * residual)[patterns].sum(axis=0) / norms
        if gain.max(initial=0) < TOLERANCE:
            break
        for lengths in patterns:
            max_gain = np.full(len(histogram), TOLERANCE)
            np.maximum.at(max_gain, lengths, gain)
            (best_indexes,) = (gain == max_gain[lengths]).nonzero()
            active[
                best_indexes[np.unique(lengths[best_indexes], return_index=True)[1]]
            ] = True
        repeats[active] = _projected_gradient_descent(
            patterns[:, active], repeats[active], histogram, weights
        )
    return patterns[:, repeats > 0], repeats[repeats > 0]


def round_repeats(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    round_up_threshold: float,
) -> tuple[PackingPlan, np.ndarray]:
    """Round repeats without exceeding the available chunks; return the plan and leftover histogram."""
    remaining = histogram.tolist()
    allocated = [0] * len(repeats)
    pattern_lengths = [tuple(filter(None, lengths)) for lengths in patterns.T.tolist()]
    frac_parts, int_parts = np.modf(repeats)
    longest_first = [
        (index, int(int_parts[index])) for index in np.flatnonzero(int_parts)[::-1]
    ]
    round_ups = [
        (index, 1)
        for index in np.argsort(-frac_parts)
        if frac_parts[index] >= round_up_threshold
    ]
    for index, n_requested in longest_first + round_ups:
        lengths = pattern_lengths[index]
        n_feasible = min(
            n_requested,
            *(remaining[length] // lengths.count(length) for length in lengths),
        )
        allocated[index] += n_feasible
        for length in lengths:
            remaining[length] -= n_feasible
    return [
        (lengths, n) for lengths, n in zip(pattern_lengths, allocated) if n
    ], np.array(remaining)


def pack_best_fit(histogram: np.ndarray) -> PackingPlan:
    """Pack chunks by best-fit decreasing, handling identically filled sequences as one group."""
    capacity = len(histogram) - 1
    groups = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_remaining = int(histogram[length])
        while n_remaining:
            free_space, lengths, repeats = groups.pop(bisect_left(groups, (length,)))
            n_per_sequence = min(free_space // length, n_remaining)
            n_sequences = min(repeats, n_remaining // n_per_sequence)
            insort(
                groups,
                (
                    free_space - n_per_sequence * length,
                    lengths + (length,) * n_per_sequence,
                    n_sequences,
                ),
            )
            if n_sequences < repeats:
                insort(groups, (free_space, lengths, repeats - n_sequences))
            n_remaining -= n_sequences * n_per_sequence
    return [(lengths, repeats) for _, lengths, repeats in groups if lengths]


def _compute_demand(patterns: np.ndarray, repeats: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(patterns.ravel(), np.tile(repeats, len(patterns)), size)


def _projected_gradient_descent(
    patterns: np.ndarray,
    repeats: np.ndarray,
    histogram: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Run accelerated projected gradient steps, preconditioned by the normal matrix's row sums."""
    patterns = np.ascontiguousarray(patterns)
    size = len(histogram)
    curvature = (weights * _compute_demand(patterns, np.ones_like(repeats), size))[
        patterns
    ].sum(axis=0)
    lookahead = repeats
    for step in range(STEPS_PER_ROUND):
        neg_gradient = (
            weights * (histogram - _compute_demand(patterns, lookahead, size))
        )[patterns].sum(axis=0)
        updated = np.maximum(lookahead + neg_gradient / curvature, 0)
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats

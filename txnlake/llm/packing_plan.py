"""Plan sequence packing from a histogram of segment lengths.

The planner enumerates patterns of up to three lengths that fill a sequence exactly, then fits their
repeat counts with non-negative least squares (Krell et al., "Efficient sequence packing without
cross-contamination", 2021). The counts are rounded, and the remaining segments are packed with
best-fit decreasing. The problem size depends on the sequence capacity, not on the corpus size.
"""

import bisect
import math
from collections import defaultdict
from typing import NamedTuple

import numpy as np

# Maximum number of candidate three-segment patterns that share the same longest length.
TRIPLES_PER_LENGTH = 12

_FIT_ITERATIONS = 300


class PackingPattern(NamedTuple):
    """A sequence layout of (length, segment count) ``runs``, repeated ``sequences`` times."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


def plan_packing(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` segments of each length ``n``.

    The histogram's last index is the sequence capacity.
    """
    candidates = enumerate_patterns(histogram)
    fitted, remaining = round_counts(
        candidates, fit_counts(candidates, histogram), histogram
    )
    return fitted + best_fit_decreasing(remaining)


def enumerate_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return rows of up to three observed lengths that sum to the capacity.

    Each row is sorted longest first and zero-padded. All singles and pairs are included. If a
    length has more than ``TRIPLES_PER_LENGTH`` triples, they are chosen by systematic sampling,
    weighted by the number of segments available for each.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    patterns = []
    for longest in lengths.tolist():
        remainder = capacity - longest
        if remainder == 0 or (remainder <= longest and histogram[remainder]):
            patterns.append((longest, remainder, 0))
        second_lengths = lengths[
            (lengths <= longest) & (2 * lengths >= remainder) & (lengths < remainder)
        ]
        weights = np.minimum(
            histogram[second_lengths], histogram[remainder - second_lengths]
        )
        second_lengths, cum_weights = second_lengths[weights > 0], np.cumsum(
            weights[weights > 0]
        )
        if len(second_lengths) > TRIPLES_PER_LENGTH:
            # Vary the sampling offset by length so that every shorter length can be selected.
            offset = longest * (math.sqrt(5) - 1) / 2 % 1
            sample_points = (
                (np.arange(TRIPLES_PER_LENGTH) + offset)
                / TRIPLES_PER_LENGTH
                * cum_weights[-1]
            )
            second_lengths = np.unique(
                second_lengths[np.searchsorted(cum_weights, sample_points)]
            )
        patterns += [
            (longest, length, remainder - length) for length in second_lengths.tolist()
        ]
    return np.array(patterns, np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimise the squared error in tokens packed per length.

    Uses accelerated projected gradient descent. Each count's step size is the inverse of its
    Hessian row sum, which bounds the curvature and prevents divergence.
    """
    weights = (np.arange(len(histogram)) / len(histogram)) ** 2
    slot_lengths = patterns.T.copy()

    def predict_histogram(counts: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, counts, len(histogram)) for lengths in slot_lengths
        )

    def compute_gradient(residual: np.ndarray) -> np.ndarray:
        return (weights * residual)[slot_lengths].sum(axis=0)

    step_sizes = 1 / compute_gradient(predict_histogram(np.ones(len(patterns))))
    counts = lookahead = np.zeros(len(patterns))
    for i in range(_FIT_ITERATIONS):
        next_counts = np.maximum(
            lookahead
            - step_sizes * compute_gradient(predict_histogram(lookahead) - histogram),
            0,
        )
        counts, lookahead = next_counts, next_counts + i / (i + 3) * (
            next_counts - counts
        )
    return counts


def round_counts(
    patterns: np.ndarray, counts: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round the counts in descending order, capping each by the segments still available.

    Returns the selected patterns and a histogram of the remaining segments.
    """
    remaining, selected = histogram.tolist(), []
    order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts >= 0.5)]
    for lengths, count in zip(patterns[order].tolist(), counts[order].tolist()):
        runs = tuple(
            (length, lengths.count(length))
            for length in dict.fromkeys(lengths)
            if length
        )
        sequence_count = min(
            int(count + 0.5),
            *(remaining[length] // per_sequence for length, per_sequence in runs)
        )
        if sequence_count:
            selected.append(PackingPattern(runs, sequence_count))
            for length, per_sequence in runs:
                remaining[length] -= sequence_count * per_sequence
    return selected, np.array(remaining)


def best_fit_decreasing(histogram: np.ndarray) -> list[PackingPattern]:
    """Assign each segment, longest first, to the sequence where it leaves the least free space.

    Sequences with the same layout are updated in bulk.
    """
    capacity = len(histogram) - 1
    by_free_space: defaultdict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: PackingPattern, free_space: int) -> None:
        if pattern.sequences:
            bisect.insort(free_spaces, free_space)
            by_free_space[free_space].append(pattern)

    add_pattern(PackingPattern((), int(histogram.sum())), capacity)
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            best_fit = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            sequence_count = min(best_fit.sequences, remaining // per_sequence)
            add_pattern(
                PackingPattern(best_fit.runs, best_fit.sequences - sequence_count),
                free_space,
            )
            add_pattern(
                PackingPattern(
                    (*best_fit.runs, (length, per_sequence)), sequence_count
                ),
                free_space - per_sequence * length,
            )
            remaining -= sequence_count * per_sequence
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
        if pattern.runs
    ]

"""Plan sequence packing from a histogram of piece lengths (based on Krell et al., 2021).

A pattern is a short list of lengths that fills a sequence exactly. Non-negative least squares fits a
repeat count for each pattern to match the histogram. The counts are rounded, and the remaining pieces
are packed with best-fit decreasing. The cost depends on the capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """A layout shared by ``repeats`` sequences, given as ordered ``runs`` of (length, piece count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_layouts(histogram: np.ndarray, max_pieces: int = 6) -> list[Layout]:
    """Return layouts that hold exactly ``histogram[n]`` pieces of each length ``n >= 1``.

    The histogram's last index is the sequence capacity. A pattern has at most ``max_pieces`` pieces.
    """
    patterns = enumerate_patterns(histogram, max_pieces)
    layouts, residual = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return layouts + best_fit(residual)


def enumerate_patterns(
    histogram: np.ndarray, max_pieces: int, samples_per_length: int = 12
) -> np.ndarray:
    """Return zero-padded rows of observed lengths that sum to the capacity.

    All patterns of one or two pieces are included. There are too many longer ones to enumerate, so
    each length gets ``samples_per_length`` samples, with the other lengths drawn by histogram frequency.
    """
    capacity = len(histogram) - 1
    rng = np.random.default_rng(0)
    lengths = np.flatnonzero(histogram)
    cumulative_counts = np.cumsum(histogram)
    patterns = np.zeros((len(lengths) * (samples_per_length + 1), max_pieces), np.int64)
    patterns[:, 0] = np.tile(lengths, samples_per_length + 1)
    is_sampled = np.arange(len(patterns)) >= len(lengths)
    for position in range(1, max_pieces - 1):
        free_space = capacity - patterns.sum(axis=1)
        samples = np.searchsorted(
            cumulative_counts,
            rng.random(len(patterns)) * cumulative_counts[-1],
            side="right",
        )
        patterns[:, position] = np.where(
            is_sampled & (samples <= free_space), samples, 0
        )
    patterns[:, -1] = capacity - patterns.sum(axis=1)
    is_feasible = (patterns[:, -1] == 0) | (histogram[patterns[:, -1]] > 0)
    return np.unique(np.sort(patterns[is_feasible], axis=1), axis=0)[:, ::-1]


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, iterations: int = 300
) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the weighted squared error against the histogram.

    The matrix is sparse and non-negative, so multiplicative updates (Daube-Witherspoon and
    Muehllehner, 1986) converge. Errors on longer and rarer lengths are weighted more heavily.
    """
    weights = np.arange(len(histogram)) / np.maximum(histogram, 1)
    lengths_by_position = np.ascontiguousarray(patterns.T)
    weighted_targets = (weights * histogram)[lengths_by_position].sum(axis=0)
    repeats = np.ones(len(patterns))
    for _ in range(iterations):
        fitted_counts = sum(
            np.bincount(lengths, repeats, len(histogram))
            for lengths in lengths_by_position
        )
        repeats *= weighted_targets / (weights * fitted_counts)[
            lengths_by_position
        ].sum(axis=0)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Layout], np.ndarray]:
    """Round repeat counts, capped by the available pieces, and return the layouts and residual histogram."""
    layouts, residual = [], histogram.tolist()
    for row in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        runs = tuple(
            Counter(length for length in patterns[row].tolist() if length).items()
        )
        repeat_count = min(
            round(repeats[row]), *(residual[length] // count for length, count in runs)
        )
        if repeat_count:
            layouts.append(Layout(runs, repeat_count))
            for length, count in runs:
                residual[length] -= repeat_count * count
    return layouts, np.array(residual)


def best_fit(histogram: np.ndarray) -> list[Layout]:
    """Pack pieces with best-fit decreasing, updating sequences with the same layout as a batch."""
    capacity = len(histogram) - 1
    layouts_by_free_space: defaultdict[int, list[Layout]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_layout(free_space: int, layout: Layout) -> None:
        if layout.repeats:
            if not layouts_by_free_space[free_space]:
                insort(free_spaces, free_space)
            layouts_by_free_space[free_space].append(layout)

    add_layout(capacity, Layout((), int(histogram.sum())))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces[index := bisect_left(free_spaces, length)]
            runs, repeats = layouts_by_free_space[free_space].pop()
            if not layouts_by_free_space[free_space]:
                del free_spaces[index]
            per_sequence = min(free_space // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            add_layout(free_space, Layout(runs, repeats - n_sequences))
            add_layout(
                free_space - per_sequence * length,
                Layout((*runs, (length, per_sequence)), n_sequences),
            )
            remaining -= per_sequence * n_sequences
    return [
        layout
        for free_space in free_spaces
        for layout in layouts_by_free_space[free_space]
        if layout.runs
    ]

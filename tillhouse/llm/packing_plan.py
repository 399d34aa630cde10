"""Builds a sequence packing plan using only a histogram of piece lengths.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination", 2021.
Runtime and plan size depend on the sequence length, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NUM_LENGTH_BUCKETS = 256
PATTERN_DEPTH = 3


class SequenceLayout(NamedTuple):
    """A layout shared by ``repeats`` sequences, with ``contents`` as ``(length, copies)`` pairs."""

    repeats: int
    contents: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * copies for length, copies in self.contents)


def plan_packing(
    histogram: np.ndarray, classes: int = NUM_LENGTH_BUCKETS, depth: int = PATTERN_DEPTH
) -> list[SequenceLayout]:
    """Return layouts for exactly ``histogram[n]`` pieces of each length n; the last n is the capacity.

    Lengths are rounded into ``classes`` buckets. A pattern is a combination of up to ``depth``
    buckets that fills a sequence, and non-negative least squares gives each pattern's repeat count.
    The rounded repeats are filled with actual lengths, and residual pieces are packed by best fit.
    """
    capacity = len(histogram) - 1
    classes = min(classes, capacity)
    length_to_bucket = (
        np.rint(np.arange(capacity + 1) * classes / capacity).astype(int).clip(1)
    )
    patterns = np.array(list(enumerate_patterns(classes, depth, classes)))
    demand = np.bincount(length_to_bucket, weights=histogram, minlength=classes + 1)
    # Weight errors by length, since a miscounted piece wastes space in proportion to its length.
    repeats = np.rint(
        fit_repeats(patterns, demand, np.arange(classes + 1) / classes)
    ).astype(int)

    remaining_counts = histogram.astype(np.int64)
    layouts = [
        layout
        for index in np.flatnonzero(repeats)
        for layout in _fill_pattern(
            patterns[index], int(repeats[index]), remaining_counts, length_to_bucket
        )
    ]
    return pack_residuals(remaining_counts, layouts)


def enumerate_patterns(
    total: int, depth: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield all non-increasing tuples of ``depth`` integers up to ``max_value`` that sum to ``total``."""
    if depth == 1:
        yield (total,)
        return
    for first in range(min(total, max_value), -(-total // depth) - 1, -1):
        for rest in enumerate_patterns(total - first, depth - 1, first):
            yield (first, *rest)


def fit_repeats(
    patterns: np.ndarray, demand: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit non-negative repeat counts to ``demand`` by weighted least squares.

    Uses the Lawson-Hanson active-set method, which selects no more patterns than there are length
    buckets, so rounding the repeat counts affects few pieces.
    """
    target = weights * demand
    tolerance = 1e-9 * max(target.max(), 1.0)
    active = np.zeros(0, int)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(demand)))
    for _ in range(10 * len(demand)):
        gains = (weights * (target - repeats @ columns))[patterns].sum(axis=1)
        gains[active] = 0
        best = gains.argmax()
        if gains[best] <= tolerance:
            break
        column = weights * np.bincount(patterns[best], minlength=len(demand))
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack([columns, column])
        while (
            (unconstrained := np.linalg.solve(columns @ columns.T, columns @ target))
            < 0
        ).any():
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            repeats += step_sizes.min() * (unconstrained - repeats)
            keep_mask = np.arange(len(active)) != infeasible[step_sizes.argmin()]
            active = active[keep_mask]
            repeats = repeats[keep_mask]
            columns = columns[keep_mask]
        repeats = unconstrained
    return np.bincount(active, weights=repeats, minlength=len(patterns))


def pack_residuals(
    remaining_counts: np.ndarray, layouts: list[SequenceLayout]
) -> list[SequenceLayout]:
    """Pack the pieces in ``remaining_counts`` into sequences using best-fit decreasing."""
    capacity = len(remaining_counts) - 1
    by_free_space = sorted((capacity - layout.used, layout) for layout in layouts)
    by_free_space.append((capacity, SequenceLayout(int(remaining_counts.sum()), ())))
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        remaining = int(remaining_counts[length])
        while remaining:
            free_space, layout = by_free_space.pop(
                bisect_left(by_free_space, (length,))
            )
            copies = min(free_space // length, remaining)
            repeats = min(layout.repeats, remaining // copies)
            remaining -= repeats * copies
            extended_layout = SequenceLayout(
                repeats, (*layout.contents, (length, copies))
            )
            insort(by_free_space, (free_space - length * copies, extended_layout))
            if repeats < layout.repeats:
                insort(
                    by_free_space,
                    (
                        free_space,
                        SequenceLayout(layout.repeats - repeats, layout.contents),
                    ),
                )
    return [layout for _, layout in by_free_space if layout.contents]


def _fill_pattern(
    pattern: np.ndarray,
    repeats: int,
    remaining_counts: np.ndarray,
    length_to_bucket: np.ndarray,
) -> Iterator[SequenceLayout]:
    """Fill a pattern up to ``repeats`` times, decrementing ``remaining_counts`` in place."""
    while repeats and (
        lengths := _select_best_fit_lengths(pattern, remaining_counts, length_to_bucket)
    ):
        contents = tuple(
            (length, lengths.count(length)) for length in dict.fromkeys(lengths)
        )
        num_filled = min(
            repeats,
            *(int(remaining_counts[length]) // copies for length, copies in contents),
        )
        np.subtract.at(remaining_counts, lengths, num_filled)
        repeats -= num_filled
        yield SequenceLayout(num_filled, contents)


def _select_best_fit_lengths(
    pattern: np.ndarray, remaining_counts: np.ndarray, length_to_bucket: np.ndarray
) -> list[int]:
    """Select one available length per bucket in a pattern, with the largest total that fits."""
    lengths_by_total: dict[int, list[int]] = {0: []}
    for bucket in pattern[pattern > 0]:
        lengths = np.flatnonzero(
            (length_to_bucket == bucket) & (remaining_counts > 0)
        ).tolist()
        lengths_by_total = {
            total + length: [*selected, length]
            for total, selected in lengths_by_total.items()
            for length in lengths
            if total + length < len(remaining_counts)
            and selected.count(length) < remaining_counts[length]
        }
    return lengths_by_total[max(lengths_by_total)] if lengths_by_total else []

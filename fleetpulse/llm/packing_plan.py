"""Plan how to pack chunks into fixed-length windows from a histogram of chunk lengths.

This follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Its
cost depends only on the window size, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The solver rounds lengths up into at most this many classes. The layout uses the exact lengths.
MAX_LENGTH_CLASSES = 512

_TOLERANCE = 1e-9


class PlacementRun(NamedTuple):
    """A run of ``count`` equal-length chunks, ``stride`` tokens apart, starting at ``first_rank``.

    ``position`` is the first chunk's offset in the concatenation of all windows.
    """

    length: int
    first_rank: int
    count: int
    position: int
    stride: int


def plan_runs(
    histogram: Mapping[int, int], window: int, min_fill: float
) -> list[PlacementRun]:
    """Assign a position to every chunk in ``histogram``, which maps length to chunk count.

    Chunks that cannot fill a window to ``min_fill`` are concatenated after all others, so some of
    them cross a window boundary.
    """
    remaining = Counter(histogram)
    runs = []
    position = 0

    def add_run(length: int, count: int, start: int, stride: int) -> None:
        runs.append(
            PlacementRun(
                length, histogram[length] - remaining[length], count, start, stride
            )
        )
        remaining[length] -= count

    for packs in (
        _least_squares_packs(remaining, window),
        _greedy_packs(remaining, window, min_fill),
    ):
        for lengths, count in packs:
            offset = position
            for length in lengths:
                add_run(length, count, offset, window)
                offset += length
            position += count * window
    for length, count in sorted((+remaining).items(), reverse=True):
        add_run(length, count, position, length)
        position += count * length
    return runs


def enumerate_combinations(size: int) -> np.ndarray:
    """Return all integer partitions of ``size`` into at most three parts, as zero-padded rows."""
    third, second = np.triu_indices(size // 2 + 1)
    first = size - second - third
    return np.column_stack([first, second, third])[first >= second]


def solve_repeat_counts(
    combinations: np.ndarray, target_counts: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeats of ``combinations`` that best match ``target_counts``.

    This is the Lawson-Hanson active-set method for non-negative least squares (NNLS). It uses no
    more combinations than there are lengths, so rounding the repeats introduces little error.
    """
    size = len(target_counts)
    scale = max(target_counts.max(), 1)
    target_counts = target_counts / scale
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    parts = np.ascontiguousarray(combinations.T)

    def count_parts(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        counts = np.bincount(combinations[indices].ravel(), np.repeat(weights, 3), size)
        counts[0] = 0
        return counts

    for _ in range(10 * size):
        gains = (target_counts - count_parts(active, repeats))[parts].sum(axis=0)
        gains[active] = 0
        entering = gains.argmax(keepdims=True)
        column = count_parts(entering, np.ones(1))
        inner_products = column[combinations[active]].sum(axis=1)
        projected = np.einsum("ij,j", gram_inv, inner_products)
        schur_complement = column @ column - inner_products @ projected
        if min(gains[entering[0]], schur_complement) <= _TOLERANCE:
            break
        # Maintain the inverse Gram matrix of the active columns with rank-one updates.
        border = np.append(projected, -1)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            border, border / schur_complement
        )
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        while True:
            unconstrained = np.einsum(
                "ij,j", gram_inv, target_counts[combinations[active]].sum(axis=1)
            )
            infeasible = np.flatnonzero(unconstrained < 0)
            if len(infeasible) == 0:
                break
            step_sizes = repeats[infeasible] / (
                repeats[infeasible] - unconstrained[infeasible]
            )
            leaving = infeasible[step_sizes.argmin()]
            keep_mask = np.arange(len(active)) != leaving
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            gram_inv = gram_inv[keep_mask][:, keep_mask]
            active = active[keep_mask]
            repeats = np.maximum(
                repeats + step_sizes.min() * (unconstrained - repeats), 0
            )[keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats * scale, len(combinations))


def _least_squares_packs(
    remaining: Counter, window: int
) -> Iterator[tuple[Sequence[int], int]]:
    """Yield rounded NNLS packs, limited by ``remaining``. The caller must deduct each from it."""
    n_classes = min(window, MAX_LENGTH_CLASSES)
    lengths_by_class = [[] for _ in range(n_classes + 1)]
    for length in sorted(remaining, reverse=True):
        lengths_by_class[-(-length * n_classes // window)].append(length)
    target_counts = np.array(
        [sum(remaining[length] for length in lengths) for lengths in lengths_by_class],
        float,
    )
    combinations = enumerate_combinations(n_classes)
    repeats = np.rint(solve_repeat_counts(combinations, target_counts)).astype(np.int64)
    for classes, n_pending in zip(
        combinations[repeats > 0].tolist(), repeats[repeats > 0].tolist()
    ):
        while n_pending:
            lengths = [
                next(filter(remaining.get, lengths_by_class[part]), 0)
                for part in classes
                if part
            ]
            count = min(n_pending, _count_available_packs(remaining, lengths))
            if count == 0:
                break
            yield lengths, count
            n_pending -= count


def _greedy_packs(
    remaining: Counter, window: int, min_fill: float
) -> Iterator[tuple[Sequence[int], int]]:
    """Yield packs built by repeatedly adding the longest remaining chunk that fits the window."""
    sorted_lengths = sorted(+remaining)
    for longest in reversed(sorted_lengths):
        while remaining[longest]:
            lengths, free_space = [longest], window - longest
            for length in reversed(
                sorted_lengths[: bisect_right(sorted_lengths, free_space)]
            ):
                count = min(
                    free_space // length, remaining[length] - (length == longest)
                )
                lengths += [length] * count
                free_space -= length * count
            if window - free_space < min_fill * window:
                break
            yield lengths, _count_available_packs(remaining, lengths)


def _count_available_packs(remaining: Counter, lengths: Sequence[int]) -> int:
    return min(
        remaining[length] // needed for length, needed in Counter(lengths).items()
    )

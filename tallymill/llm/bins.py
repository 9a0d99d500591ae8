"""Per-shard bin packing using the Martello-Toth reduction followed by best-fit decreasing.

A feasible set of items *dominates* another if the other can be partitioned into subsets, each no
longer in total than a distinct item of the first. If one set dominates all others containing a given item,
some optimal packing uses it as a bin, so that bin can be fixed to reduce the problem (Martello and
Toth, "Lower bounds and reduction procedures for the bin packing problem", 1990).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Bin = list[int]


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[Bin]:
    """Pack `lengths` into bins, returned as lists of lengths. Each length must be between 1 and `capacity`."""
    length_counts = np.bincount(lengths, minlength=capacity + 1)
    fixed_bins = fix_dominant_bins(length_counts, capacity)
    return fixed_bins + best_fit_decreasing(length_counts, capacity)


def fix_dominant_bins(length_counts: np.ndarray, capacity: int) -> list[Bin]:
    """Return dominant bins of up to three items, subtracting their items from `length_counts` in place."""
    fixed_bins = []
    for length in np.flatnonzero(length_counts)[::-1].tolist():
        while length_counts[length]:
            length_counts[length] -= 1
            dominant_items = _find_dominant_items(length_counts, capacity - length)
            length_counts[length] += 1
            if dominant_items is None:
                break
            # Removing items only eliminates alternatives, so the bin stays dominant while its items are available.
            required_counts = Counter([length, *dominant_items])
            n_bins = int(
                min(
                    length_counts[item] // count
                    for item, count in required_counts.items()
                )
            )
            for item, count in required_counts.items():
                length_counts[item] -= count * n_bins
            fixed_bins += [[length, *dominant_items] for _ in range(n_bins)]
    return fixed_bins


def _find_dominant_items(length_counts: np.ndarray, free_space: int) -> Bin | None:
    """Return up to two items that dominate every other way to fill `free_space`, or None if dominance is unproven."""
    if length_counts[free_space]:
        return [free_space]
    feasible_lengths = np.flatnonzero(length_counts[:free_space])
    items = np.repeat(feasible_lengths, np.minimum(length_counts[feasible_lengths], 3))
    if not len(items):
        return []
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the longest preceding item that still fits.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    longer = items[pair_indices >= 0]
    shorter = items[pair_indices[pair_indices >= 0]]
    longest = int(items[-1])
    if (longer + shorter <= longest).all():
        return [longest]
    if (
        pair_indices[-1] >= 0
        and ((shorter <= shorter[-1]) | (longer + shorter <= longest)).all()
    ):
        return [longest, int(shorter[-1])]
    return None


def best_fit_decreasing(length_counts: np.ndarray, capacity: int) -> list[Bin]:
    """Assign each item in `length_counts`, longest first, to the fullest bin with enough free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in np.repeat(np.arange(len(length_counts)), length_counts)[
        ::-1
    ].tolist():
        position = bisect_left(open_bins, (length, 0))
        if position < len(open_bins):
            free_space, bin_index = open_bins.pop(position)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins

"""Bin packing on a histogram of item sizes.

Items of equal size are interchangeable, so a plan is a list of patterns, each with a bin count.
Plan size and running time depend only on the capacity, not on the number of items.
The reduction is procedure MTRP of Martello and Toth, "Lower bounds and reduction procedures for
the bin packing problem" (1990).
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BinPattern:
    """A group of `bins` identical bins, each holding `items` given as (size, copies) pairs."""

    items: tuple[tuple[int, int], ...]
    bins: int

    @property
    def load(self) -> int:
        """The capacity used in each bin."""
        return sum(size * copies for size, copies in self.items)


def _find_dominant_fill(
    available_counts: np.ndarray, free_space: int
) -> list[int] | None:
    """Return up to two item sizes that provably dominate all other fills of `free_space`, or None.

    One set dominates another if the other can be partitioned into subsets that each fit within one
    of its items. `available_counts` holds the number of available items, indexed by size.
    """
    # We only need to know whether three items fit, so cap the count of each size at three.
    candidates = np.repeat(
        np.arange(free_space + 1), np.minimum(available_counts[: free_space + 1], 3)
    )
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    max_items = np.searchsorted(np.cumsum(candidates[:3]), free_space, "right")
    if max_items == 1 or largest == free_space:
        return [largest]
    if max_items > 2:
        return None
    pair_indices = np.searchsorted(candidates, free_space - candidates, "right")
    pair_indices = np.minimum(pair_indices, np.arange(len(candidates))) - 1
    larger = candidates[pair_indices >= 0]
    smaller = candidates[pair_indices[pair_indices >= 0]]
    exceeds_largest = larger + smaller > largest
    if not exceeds_largest.any():
        return [largest]
    if pair_indices[-1] >= 0 and smaller[exceeds_largest].max() <= smaller[-1]:
        return [largest, int(smaller[-1])]
    return None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining counts.

    Removing items only removes alternatives, so a dominant set stays dominant until one of its
    sizes is exhausted. All of its bins can therefore be fixed in one step.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed_patterns, previous_count = [], -1
    while len(fixed_patterns) > previous_count:
        previous_count = len(fixed_patterns)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size]:
                available_counts = remaining.copy()
                available_counts[size] -= 1
                fill_sizes = _find_dominant_fill(available_counts, capacity - size)
                if fill_sizes is None:
                    break
                items = Counter([size, *fill_sizes])
                num_bins = min(
                    int(remaining[item]) // copies for item, copies in items.items()
                )
                remaining[list(items)] -= [
                    num_bins * copies for copies in items.values()
                ]
                fixed_patterns.append(BinPattern(tuple(items.items()), num_bins))
    return fixed_patterns, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack each item, largest first, into the fullest bin that has enough free space."""

    def free_space(pattern: BinPattern) -> int:
        return capacity - pattern.load

    patterns = [BinPattern((), sum(counts.values()))]
    for size, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_fit = patterns.pop(bisect_left(patterns, size, key=free_space))
            # A bin remains the best fit until no more items of this size fit in it.
            copies = min(free_space(best_fit) // size, remaining)
            num_bins = min(best_fit.bins, remaining // copies)
            insort(
                patterns,
                BinPattern((*best_fit.items, (size, copies)), num_bins),
                key=free_space,
            )
            if num_bins < best_fit.bins:
                insort(
                    patterns,
                    BinPattern(best_fit.items, best_fit.bins - num_bins),
                    key=free_space,
                )
            remaining -= num_bins * copies
    return [pattern for pattern in patterns if pattern.items]

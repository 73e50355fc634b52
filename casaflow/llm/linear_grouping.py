"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) over a histogram of item lengths.

Identical bins are run-length encoded, so time and memory depend on the bin capacity rather than on the number of
items.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-9
# Iteration limit per group. Every simplex basis is a feasible packing, so stopping early only affects optimality.
_MAX_STEPS_PER_GROUP = 50

# A group's items as [length, count] pairs, longest first.
Group = deque[list[int]]


class Bins(NamedTuple):
    """A run of `count` identical bins, with each bin's free capacity and its contents as (length, copies) pairs."""

    free: int
    count: int
    contents: tuple[tuple[int, int], ...]

    def filled(self, count: int, length: int, copies: int) -> "Bins":
        """Return a run of `count` of these bins, each with `copies` more items of the given length."""
        return Bins(
            self.free - length * copies, count, (*self.contents, (length, copies))
        )


def _pop_longest(group: Group, n_items: int) -> Iterator[list[int]]:
    """Pop up to `n_items` of the group's longest items, yielding [length, count] pairs."""
    while n_items and group:
        length, n_available = group[0]
        n_popped = min(n_items, n_available)
        n_items -= n_popped
        group[0][1] -= n_popped
        if n_popped == n_available:
            group.popleft()
        yield [length, n_popped]


def split_equal_groups(histogram: Mapping[int, int], n_groups: int) -> list[Group]:
    """Split the items, longest first, into at most `n_groups` equal-sized groups. The last group may be smaller."""
    items = deque(
        [length, count] for length, count in sorted(histogram.items(), reverse=True)
    )
    group_size = -(-sum(histogram.values()) // n_groups)
    groups = []
    while items:
        groups.append(deque(_pop_longest(items, group_size)))
    return groups


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the item count per size in the highest-value bin."""
    by_size = np.lexsort((-prices, sizes))
    candidates = by_size[
        np.diff(np.maximum.accumulate(prices[by_size].clip(0)), prepend=0) > _TOLERANCE
    ]
    best_values = np.zeros(capacity + 1)
    for size, price in zip(sizes[candidates], prices[candidates]):
        while size <= capacity:
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
            size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes), np.int64)
    free_capacity = capacity
    while len(candidates := candidates[sizes[candidates] <= free_capacity]):
        best_idx = candidates[
            np.argmax(
                best_values[free_capacity - sizes[candidates]] + prices[candidates]
            )
        ]
        configuration[best_idx] += 1
        free_capacity -= sizes[best_idx]
    return configuration


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the configuration LP by column generation, minimising the bins needed to meet demand for a few sizes.

    Returns a matrix with one row of per-size item counts for each configuration, and each one's fractional bin count.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Equal demands make the simplex method stall, so perturb them by far less than one item.
    bin_counts = inverse @ (
        demands + np.random.default_rng(0).uniform(0, 1e-3, len(sizes))
    )
    for _ in range(_MAX_STEPS_PER_GROUP * len(sizes)):
        prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, prices, capacity)
        if prices @ entering <= 1 + 1e-6:
            break
        direction = inverse @ entering
        pivot_candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = pivot_candidates[
            np.argmin(bin_counts[pivot_candidates] / direction[pivot_candidates])
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        step_size = bin_counts[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        bin_counts -= direction * step_size
        basis[leaving], inverse[leaving], bin_counts[leaving] = (
            entering,
            pivot_row,
            step_size,
        )
    return basis, bin_counts


def _build_lp_bins(groups: list[Group], capacity: int) -> Iterator[Bins]:
    """Round the LP solution down and fill its bins using actual item lengths. Unpacked items remain in `groups`."""
    sizes = np.array([group[0][0] for group in groups])
    demands = np.array([sum(count for _, count in group) for group in groups])
    for configuration, bin_count in zip(
        *solve_configuration_lp(sizes, demands, capacity)
    ):
        runs = [Bins(capacity, int(bin_count + 0.01), ())]
        for group_idx in np.repeat(np.arange(len(groups)), configuration):
            next_runs = []
            for run in runs:
                packed = [
                    run.filled(count, length, 1)
                    for length, count in _pop_longest(groups[group_idx], run.count)
                ]
                next_runs += [
                    *packed,
                    run._replace(count=run.count - sum(part.count for part in packed)),
                ]
            runs = [run for run in next_runs if run.count]
        yield from (run for run in runs if run.contents)


def best_fit_decreasing(
    bins: list[Bins], histogram: Mapping[int, int], capacity: int
) -> list[Bins]:
    """Pack each item, longest first, into the fullest bin it fits in, opening a new bin if there is none."""
    bins = sorted(bins)
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            run_idx = bisect_left(bins, (length,))
            run = (
                bins.pop(run_idx)
                if run_idx < len(bins)
                else Bins(capacity, n_remaining, ())
            )
            # A bin remains the best fit until it can't hold another item of this length.
            copies = min(run.free // length, n_remaining)
            n_bins_used = min(run.count, n_remaining // copies)
            n_remaining -= n_bins_used * copies
            insort(bins, run.filled(n_bins_used, length, copies))
            if run.contents and n_bins_used < run.count:
                insort(bins, run._replace(count=run.count - n_bins_used))
    return bins


def plan_bins(
    histogram: Mapping[int, int], capacity: int, large_fraction: float, n_groups: int
) -> list[Bins]:
    """Plan a bin packing for a histogram of item lengths from 1 to `capacity`.

    Items longer than `large_fraction` of a bin are rounded up to their group's maximum length, which leaves few enough
    sizes to solve the configuration LP. Leftover large items and all short items are then packed by best fit.
    A run is only split when a length or a group is exhausted, so there are at most `3 * (capacity + n_groups)` runs.
    """
    large_items = {
        length: count
        for length, count in histogram.items()
        if length > large_fraction * capacity
    }
    groups = split_equal_groups(large_items, n_groups)
    bins = list(_build_lp_bins(groups, capacity)) if groups else []
    remaining_items = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    for length, count in (item for group in groups for item in group):
        remaining_items[length] += count
    return best_fit_decreasing(bins, remaining_items, capacity)

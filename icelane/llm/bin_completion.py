"""Bin completion (Korf 2002) for packing the lengths of one shard within a single task.

The search fills one bin at a time, starting from the largest remaining item, and branches only on
undominated completions. The best-fit-decreasing packing is the initial incumbent. A branch is
pruned as soon as its waste plus a lower bound on the remaining waste shows that it cannot beat the
incumbent. Subset sums are stored as bitsets in Python integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

Bin = list[int]


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Pack `counts[n]` items of each length n into bins of capacity `len(counts) - 1`."""
    capacity = len(counts) - 1
    bins: list[Bin] = []
    bins_by_space: dict[int, list[Bin]] = {}
    space_bitset = 0
    for length in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        if fit_bitset := space_bitset >> length:
            free_space = length + (fit_bitset & -fit_bitset).bit_length() - 1
            target_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_bitset ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_space.setdefault(free_space - length, []).append(target_bin)
        space_bitset |= 1 << (free_space - length)
    return bins


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the unused capacity in any packing of these items.

    Each item larger than half the capacity needs its own bin. Gaps of size at most n in those bins
    can only hold items of length at most n, so any gap space beyond those items' total is wasted.
    """
    gaps = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gaps * (counts[::-1][: len(gaps)] - counts[: len(gaps)])).max()
    )


def _is_dominated(completion: Bin, slack: int, counts: np.ndarray) -> bool:
    """Check whether an excluded item can be added, or can replace a subset that it dominates."""
    subset_sums, multi_item_sums = 1, 0
    for length in completion:
        multi_item_sums |= (subset_sums - 1) << length
        subset_sums |= subset_sums << length
    larger_sums = subset_sums << 1 if slack else 0
    covered = 1
    while covered < slack:
        shift = min(covered, slack - covered)
        larger_sums = larger_sums | larger_sums << shift
        covered = covered + shift
    excluded = int.from_bytes(
        np.packbits(counts > 0, bitorder="little").tobytes(), "little"
    )
    for length, num_used in Counter(completion).items():
        if num_used == counts[length]:
            excluded ^= 1 << length
    return bool((multi_item_sums | larger_sums) & excluded)


class _BranchAndBoundSearch:
    """Anytime depth-first branch-and-bound search. `best` holds the incumbent solution."""

    def __init__(self, counts: np.ndarray, steps: int):
        self.counts, self.steps = counts.copy(), steps
        self.capacity = len(counts) - 1
        self.total = int(counts @ np.arange(len(counts)))
        self.best = best_fit_decreasing(counts)
        self.bins: list[Bin] = []
        self.waste = 0

    def spare(self) -> int:
        """Return the remaining waste budget for a packing with fewer bins than the incumbent."""
        return (len(self.best) - 1) * self.capacity - self.total - self.waste

    def fillings(self, free_space: int) -> Iterator[Bin]:
        """Yield undominated completions of `free_space` within the waste budget, fullest first."""
        if not free_space or self.counts[free_space]:
            yield [free_space] if free_space else []
            return
        lengths = np.flatnonzero(self.counts[:free_space])
        items = np.repeat(
            lengths, np.minimum(self.counts[lengths], free_space // lengths)
        )[::-1].tolist()
        # reachable[n] is the bitset of subset sums of the n largest items.
        reachable, sum_mask = [1], (2 << free_space) - 1
        for length in items:
            reachable.append((reachable[-1] | reachable[-1] << length) & sum_mask)
        candidate_sums = reachable[-1]
        while (
            candidate_sums
            and (slack := free_space + 1 - candidate_sums.bit_length()) <= self.spare()
        ):
            candidate_sums ^= 1 << (free_space - slack)
            for completion in _subsets_with_sum(items, reachable, free_space - slack):
                if not _is_dominated(completion, slack, self.counts):
                    yield completion
                self.steps -= 1
                if self.steps <= 0 or slack > self.spare():
                    return

    def fillings_in_batches(self, free_space: int) -> Iterator[Bin]:
        """Yield the same completions as `fillings`, recomputed in batches that double in size.

        The search stack can be thousands of bins deep, so a suspended generator must not keep its
        subset-sum table in memory.
        """
        offset = 0
        while batch := list(islice(self.fillings(free_space), offset, 2 * offset + 1)):
            yield from batch
            offset += len(batch)

    def branches(self) -> Iterator[bool]:
        """Apply each completion of the largest item's bin in turn, backtracking after the yield."""
        largest = int(np.flatnonzero(self.counts)[-1])
        self.counts[largest] -= 1
        for completion in self.fillings_in_batches(self.capacity - largest):
            slack = self.capacity - largest - sum(completion)
            self.bins.append([largest, *completion])
            self.waste += slack
            np.subtract.at(self.counts, completion, 1)
            yield True
            np.add.at(self.counts, completion, 1)
            self.waste -= slack
            self.bins.pop()
        self.counts[largest] += 1

    def run(self) -> list[Bin]:
        min_bins = -(-(self.total + waste_lower_bound(self.counts)) // self.capacity)
        stack = [self.branches()]
        while stack and self.steps > 0 and len(self.best) > min_bins:
            self.steps -= 1
            if not next(stack[-1], False):
                stack.pop()
            elif waste_lower_bound(self.counts) > self.spare():
                continue
            elif self.counts.any():
                stack.append(self.branches())
            else:
                self.best = list(self.bins)
        return self.best


def _subsets_with_sum(
    items: list[int], reachable: list[int], target_sum: int
) -> Iterator[Bin]:
    """Yield each multiset of `items` (sorted descending) that adds up to `target_sum`.

    Results are ordered by their smallest item, descending, to save small items for later gaps.
    """

    def iter_smallest_items(remaining: int, stop: int) -> Iterator[tuple[int, int]]:
        for index in range(stop):
            length = items[index]
            is_last_copy = index + 1 == stop or items[index + 1] != length
            if (
                is_last_copy
                and length <= remaining
                and reachable[index] >> (remaining - length) & 1
            ):
                yield remaining - length, index

    if not target_sum:
        yield []
    subset = []
    stack = [iter_smallest_items(target_sum, len(items))]
    while stack:
        del subset[len(stack) - 1 :]
        choice = next(stack[-1], None)
        if choice is None:
            stack.pop()
            continue
        remaining, index = choice
        subset.append(items[index])
        if remaining:
            stack.append(iter_smallest_items(remaining, index))
        else:
            yield subset[::-1]


def pack_lengths(lengths: np.ndarray, capacity: int, steps: int) -> list[Bin]:
    """Pack lengths in the range 1 to `capacity` into bins.

    The packing is optimal if the search finishes within `steps`. Otherwise it is the best found so
    far, which contains every item and never uses more bins than best-fit decreasing.
    """
    return _BranchAndBoundSearch(
        np.bincount(lengths, minlength=capacity + 1), steps
    ).run()

"""Bin packing for one bounded group of items using bin completion, a branch-and-bound search.

See Korf, "A New Algorithm for Optimal Bin Packing" (2002).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import compress

Bins = list[list[int]]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> Bins:
    """Place each item, largest first, into the fullest bin that can hold it."""
    bins, free_space_by_bin = [], []
    for size in sorted(sizes, reverse=True):
        index = bisect_left(free_space_by_bin, (size, 0))
        if index == len(free_space_by_bin):
            free_space_by_bin.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = free_space_by_bin.pop(index)
        bins[bin_index].append(size)
        insort(free_space_by_bin, (free_space - size, bin_index))
    return bins


def waste_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on waste: space in large items' bins that smaller items cannot fill."""
    sorted_sizes = sorted(sizes)
    waste = carryover = n_used = 0
    for large_size in reversed(
        sorted_sizes[bisect_right(sorted_sizes, capacity // 2) :]
    ):
        while sorted_sizes[n_used] <= capacity - large_size:
            carryover = carryover + sorted_sizes[n_used]
            n_used = n_used + 1
        filled = min(carryover, capacity - large_size)
        carryover = carryover - filled
        waste = waste + capacity - large_size - filled
    return waste


def complete_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack positive sizes into the fewest bins found, never more than best-fit decreasing uses.

    The result is optimal if the search ends within ``max_steps``. Every item is packed either way.
    """
    total = sum(sizes)
    best = best_fit_decreasing(sizes, capacity)
    min_bins = -(-(total + waste_lower_bound(sizes, capacity)) // capacity)
    unpacked = _UnpackedItems(sizes, capacity, max_steps)
    bins = []
    waste = 0
    branches = [unpacked.fillings()]
    while branches and len(best) > min_bins and unpacked.steps_left > 0:
        if len(bins) == len(branches):
            waste -= capacity - sum(bins[-1])
            unpacked.change(bins.pop(), +1)
        completion = next(branches[-1], None)
        # Completions are ordered by increasing waste, so prune once one cannot beat the incumbent.
        if (
            completion is None
            or total + waste + capacity - sum(completion) > (len(best) - 1) * capacity
        ):
            branches.pop()
            continue
        bins.append(completion)
        waste += capacity - sum(completion)
        unpacked.change(completion, -1)
        if unpacked.present:
            branches.append(unpacked.fillings())
        else:
            best = list(bins)
    return best


class _UnpackedItems:
    """Items that remain to be packed. Sets of sizes and subset sums are integer bitsets."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = [0] * (capacity + 1)
        self.present = 0
        self.change(sizes, +1)

    def change(self, sizes: Sequence[int], delta: int) -> None:
        for size in sizes:
            self.counts[size] += delta
            if self.counts[size] in (0, delta):
                self.present ^= 1 << size

    def fillings(self) -> Iterator[list[int]]:
        """Yield the undominated bin completions containing the largest item, fullest first."""
        largest = self.present.bit_length() - 1
        free_space = self.capacity - largest
        counts = self.counts[: free_space + 1]
        if largest <= free_space:
            counts[largest] -= 1
        if counts[free_space]:
            yield [largest, free_space]
            return

        sizes = list(compress(range(free_space + 1), counts))
        size_counts = list(filter(None, counts))
        sums = 1
        reachable = [1]
        free_space_mask = (2 << free_space) - 1
        for size, n in zip(sizes, size_counts):
            for _ in range(min(n, free_space // size)):
                sums |= sums << size & free_space_mask
            reachable.append(sums if sums != reachable[-1] else reachable[-1])

        def find_subsets_with_sum(target: int, n_sizes: int) -> Iterator[list[int]]:
            self.steps_left -= 1
            if target == 0:
                yield []
            for index in reversed(range(bisect_right(sizes, target, hi=n_sizes))):
                if self.steps_left <= 0 or not reachable[index + 1] >> target & 1:
                    return
                size = sizes[index]
                for n in range(min(size_counts[index], target // size), 0, -1):
                    if reachable[index] >> (target - n * size) & 1:
                        for smaller_items in find_subsets_with_sum(
                            target - n * size, index
                        ):
                            yield [size] * n + smaller_items

        while sums:
            target = sums.bit_length() - 1
            sums ^= 1 << target
            for subset in find_subsets_with_sum(target, len(sizes)):
                if not self._is_dominated(largest, subset, free_space - target):
                    yield [largest, *subset]

    def _is_dominated(self, largest: int, subset: list[int], waste: int) -> bool:
        """Check if an excluded item could be added, or replace items totalling at most its size."""
        used = Counter([largest, *subset])
        excluded = self.present - sum(
            1 << size for size in used if used[size] == self.counts[size]
        )
        subset_sums, multi_item_sums = 1, 0
        for size in subset:
            multi_item_sums |= (subset_sums - 1) << size
            subset_sums |= subset_sums << size
        larger_sizes = subset_sums << 1 if waste else 0
        span = 1
        while span < waste:
            larger_sizes = larger_sizes | larger_sizes << min(span, waste - span)
            span = 2 * span
        return bool(excluded & (multi_item_sums | larger_sizes))

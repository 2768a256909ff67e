"""Bin packing by bin completion, based on Korf, "A new algorithm for optimal bin packing" (2002).

Items of equal size are interchangeable, so the search operates on ``counts``, the number of items of each size,
and a bin is a tuple of item sizes. Sets of sizes and subset sums are stored as Python integer bitsets.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

Bin = tuple[int, ...]


def best_fit_decreasing(counts: np.ndarray) -> list[Bin]:
    """Pack each item, largest first, into the fullest bin it fits in. The bin capacity is ``len(counts) - 1``."""
    capacity = len(counts) - 1
    bins_by_residual: list[list[list[int]]] = [[] for _ in counts]
    residual_bits = 0
    for size in np.repeat(np.arange(capacity + 1), counts)[::-1].tolist():
        residual, best_bin = capacity, []
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            residual_bits ^= (not bins_by_residual[residual]) << residual
        best_bin.append(size)
        bins_by_residual[residual - size].append(best_bin)
        residual_bits |= 1 << residual - size
    return [tuple(sizes) for bins in bins_by_residual for sizes in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on waste: the space smaller items cannot fill in bins with an item over half capacity."""
    residuals = np.arange(len(counts) // 2)
    return int(
        np.cumsum(residuals * (counts[::-1][residuals] - counts[residuals])).max()
    )


class _StepLimitExceeded(Exception):
    pass


class BinCompletion:
    """Depth-first branch and bound that fills one bin at a time, starting each with the largest remaining item."""

    def __init__(self, counts: np.ndarray, max_steps: int) -> None:
        self._left = counts.copy()
        self._capacity = len(counts) - 1
        self._volume = int(counts @ np.arange(len(counts)))
        self._steps = max_steps

    def improve(self, incumbent: list[Bin]) -> list[Bin]:
        """Return the best packing found, which is optimal unless the step limit is exceeded."""
        try:
            for incumbent in self._better_packings(len(incumbent)):
                continue
        except _StepLimitExceeded:
            pass
        return incumbent

    def _better_packings(self, num_bins: int) -> Iterator[list[Bin]]:
        min_waste = waste_lower_bound(self._left)
        self._spare = (num_bins - 1) * self._capacity - self._volume
        path: list[Bin] = []
        branches = [self._branch(path)]
        while branches and (num_bins - 1) * self._capacity - self._volume >= min_waste:
            if not next(branches[-1], False):
                branches.pop()
            elif self._left.any():
                branches.append(self._branch(path))
            else:
                self._spare -= (num_bins - len(path)) * self._capacity
                num_bins = len(path)
                yield list(path)

    def _branch(self, path: list[Bin]) -> Iterator[bool]:
        """For each bin completion that could improve on the incumbent, append it to ``path``, yield, then backtrack.

        ``_spare`` is the remaining waste budget for a packing that uses one fewer bin than the incumbent.
        """
        largest = int(np.flatnonzero(self._left)[-1])
        self._left[largest] -= 1
        for waste, completion in self._undominated_fillings(self._capacity - largest):
            self._spare -= waste
            if waste_lower_bound(self._left) <= self._spare:
                path.append((largest, *completion))
                yield True
                path.pop()
            self._spare += waste
        self._left[largest] += 1

    def _undominated_fillings(self, residual: int) -> Iterator[tuple[int, Bin]]:
        """Yield (waste, completion) pairs, least waste first, temporarily removing their items from ``_left``."""
        if not residual or self._left[residual]:
            # A single item that fits exactly dominates every other completion.
            self._left[residual] -= bool(residual)
            yield 0, (residual,) if residual else ()
            self._left[residual] += bool(residual)
            return
        sizes = np.flatnonzero(self._left[:residual])
        reachable = _subset_sums(
            sizes.tolist(),
            np.minimum(self._left[sizes], residual // sizes).tolist(),
            residual,
        )
        waste = 0
        while waste <= min(residual, self._spare):
            if reachable[-1] >> residual - waste & 1:
                for completion in self._subsets(sizes, reachable, residual - waste):
                    if not self._is_dominated(completion, waste, residual):
                        yield waste, completion
            waste += 1

    def _subsets(
        self, sizes: np.ndarray, reachable: list[int], total: int
    ) -> Iterator[Bin]:
        """Yield subsets of items that sum to ``total``. Even splits come first, to preserve small items for later."""
        self._steps -= 1
        if self._steps < 0:
            raise _StepLimitExceeded
        if not total:
            yield ()
            return
        half_idx, end_idx = np.searchsorted(
            sizes, [(total + 1) // 2, total + 1]
        ).tolist()
        for idx in chain(range(half_idx, end_idx), range(half_idx - 1, -1, -1)):
            size = int(sizes[idx])
            if idx < half_idx and not reachable[idx + 1] >> total & 1:
                return
            for copies in range(min(int(self._left[size]), total // size), 0, -1):
                if reachable[idx] >> total - copies * size & 1:
                    self._left[size] -= copies
                    for rest in self._subsets(
                        sizes[:idx], reachable, total - copies * size
                    ):
                        yield (size,) * copies + rest
                    self._left[size] += copies

    def _is_dominated(self, completion: Bin, waste: int, residual: int) -> bool:
        """Check if an unpacked item can be added, or can replace a smaller item or several of no greater total size."""
        single_item_sums, multi_item_sums = 0, 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        dominating = multi_item_sums
        for extra in range(1, waste + 1):
            dominating |= (single_item_sums | multi_item_sums | 1) << extra
        unpacked = int.from_bytes(
            np.packbits(self._left[: residual + 1] > 0, bitorder="little").tobytes(),
            "little",
        )
        return bool(dominating & unpacked)


def _subset_sums(sizes: list[int], counts: list[int], limit: int) -> list[int]:
    """Return a bitset of the reachable subset sums up to ``limit`` for each prefix of ``sizes``."""
    reachable = [1]
    sums = 1
    limit_mask = (2 << limit) - 1
    for size, count in zip(sizes, counts):
        if not (limit_mask ^ sums) >> size:
            break
        for _ in range(count):
            sums |= sums << size & limit_mask
        reachable.append(sums)
    return reachable + [sums] * (len(sizes) + 1 - len(reachable))

"""Regression trees over sparse term weights: batch prediction and histogram-based training.

A *test* is a split condition that checks whether a term's weight exceeds ``level / LEVELS``. It is
encoded as ``term_index * LEVELS + level``. *Sums* are arrays whose first axis holds the gradient
sum, the Hessian sum and the row count.
"""

from bisect import insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, count
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from threadmood.models.sparse import SparseRows
from threadmood.models.tallies import Tally

# Weights lie in [0, 1], so all terms share one grid. A term's bins are quantiles on that grid.
LEVELS = 256
MAX_BINS = 16

# Leaf value regularisation and tree size limits.
L1_PENALTY = 0.1
L2_PENALTY = 0.1
MAX_LEAVES = 31
MIN_LEAF_ROWS = 20

# Gradients are quantised so that their sums are exact and partitioning cannot affect the model.
GRADIENT_STEP = 2.0**-20
_UNITS = (GRADIENT_STEP, GRADIENT_STEP, 1.0)

Routing = tuple[np.ndarray, list[np.ndarray]]


def strictest_tests(features: SparseRows) -> np.ndarray:
    """Return the highest-threshold test that each non-zero entry passes for its term."""
    levels = np.minimum(np.ceil(features.weights * LEVELS), LEVELS).astype(int)
    return features.terms * LEVELS + levels - 1


def choose_split_tests(sorted_tests: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Select equal-frequency bin boundaries from the sorted strictest tests and their counts.

    Every term that occurs in enough rows to fill a leaf gets a presence test. More frequent terms
    get additional thresholds between their observed weights.
    """
    _, term_starts, term_idx = np.unique(
        sorted_tests // LEVELS, return_index=True, return_inverse=True
    )
    offsets = np.cumsum(counts) - counts
    n_below = offsets - offsets[term_starts][term_idx]
    total = np.bincount(term_idx, counts)[term_idx]
    quantile = n_below * np.minimum(total // MIN_LEAF_ROWS, MAX_BINS) // total
    is_bin_start = (n_below == 0) | (np.diff(quantile, prepend=0) > 0)
    midpoints = (np.roll(sorted_tests, 1) + sorted_tests) // 2 + 1
    tests = np.where(n_below == 0, sorted_tests // LEVELS * LEVELS, midpoints)
    return tests[is_bin_start & (total - n_below >= MIN_LEAF_ROWS)].astype(np.int32)


class TermIndex(NamedTuple):
    """An inverted index over a feature batch, mapping each test to the rows that pass it."""

    n_rows: int
    strictest_tests: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, features: SparseRows) -> "TermIndex":
        """Build the index by sorting non-zero entries by the strictest test that each passes."""
        tests = strictest_tests(features)
        order = np.argsort(tests, kind="stable")
        unique_tests, starts = np.unique(tests[order], return_index=True)
        arrays = unique_tests, np.append(starts, len(tests)), features.rows[order]
        return cls(features.n_rows, *(array.astype(np.int32) for array in arrays))

    def only(self, tests: np.ndarray) -> "TermIndex":
        """Return a smaller index that supports only the given tests."""
        boundaries = np.union1d(tests, (tests // LEVELS + 1) * LEVELS)
        starts = self.offsets[np.searchsorted(self.strictest_tests, boundaries)]
        return self._replace(
            strictest_tests=boundaries, offsets=np.append(starts, self.offsets[-1])
        )

    def route(
        self,
        parents: np.ndarray,
        tests: np.ndarray,
        partial_routing: Routing | None = None,
    ) -> Routing:
        """Apply a tree's splits and return each row's leaf and the rows moved by each split.

        If given, ``partial_routing`` is the result for a prefix of the splits. It is updated in
        place.
        """
        leaves, moved_rows = partial_routing or (np.zeros(self.n_rows, np.int16), [])
        parents = parents[len(moved_rows) :]
        tests = tests[len(moved_rows) :]
        next_term = (tests // LEVELS + 1) * LEVELS
        spans = self.offsets[
            np.searchsorted(self.strictest_tests, [tests, next_term])
        ].tolist()
        for leaf, parent, start, end in zip(
            count(len(moved_rows) + 1), parents.tolist(), *spans
        ):
            passing_rows = self.rows[start:end]
            moved_rows.append(passing_rows[leaves.take(passing_rows) == parent])
            leaves.put(moved_rows[-1], leaf)
        return leaves, moved_rows


class Tree(NamedTuple):
    """A regression tree stored as a sequence of splits.

    Split ``i`` moves the rows of leaf ``parents[i]`` that pass ``tests[i]`` to leaf ``i + 1``, the
    right child. The remaining rows form the left child. ``values`` holds one score per leaf.
    ``shifts`` holds, per split, the right child's score minus the left child's at split time.
    """

    parents: np.ndarray
    tests: np.ndarray
    values: np.ndarray
    shifts: np.ndarray

    def predict(self, index: TermIndex) -> np.ndarray:
        """Return the predicted score for each row."""
        return self.values.take(index.route(self.parents, self.tests)[0])


class SplitRequest(NamedTuple):
    """A request to evaluate the last ``n_new`` splits. Only ``open_leaves`` can still be split."""

    parents: np.ndarray
    tests: np.ndarray
    n_new: int
    open_leaves: list[int]


class SplitCandidate(NamedTuple):
    """A leaf's total sums and its best split, if any."""

    total: np.ndarray
    gain: float = 0.0
    test: int = -1


def _soft_threshold_gradient(sums: np.ndarray) -> np.ndarray:
    return np.maximum(np.abs(sums[0]) - L1_PENALTY, 0)


def _optimal_leaf_value(sums: np.ndarray) -> np.ndarray:
    return -np.sign(sums[0]) * _soft_threshold_gradient(sums) / (sums[1] + L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return _soft_threshold_gradient(sums) ** 2 / (sums[1] + L2_PENALTY)


class SplitSearch:
    """Tracks the sums needed to find the best of ``tests`` for each open leaf of a tree.

    A *histogram* holds the sums for each test's bin, plus a final key for the sums over all rows.
    Only a split's right (passing) child needs one: the left is derived by subtracting it from the
    parent.

    ``choices`` holds the split candidates of the newest leaves: initially the root, then the left
    and right child of each split in turn. Candidates are small, whereas the sums take up to 32
    bytes per test and open leaf.
    """

    def __init__(self, tests: np.ndarray, histogram: Tally):
        n_bins = np.bincount(tests // LEVELS)
        self._tests = tests
        self._next_term = np.repeat(np.cumsum(n_bins), n_bins)
        # Per leaf: total sums, candidate test indices, and the right child's sums for each test.
        self._leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        test_indices = np.arange(len(tests))
        total, right_sums = self._sums(histogram, test_indices)
        self.choices = [self._open(0, total, test_indices, right_sums)]

    def follow(self, request: SplitRequest, histograms: list[Tally]) -> None:
        """Apply a request's new splits, given the histograms of their right children."""
        self._leaves = {leaf: self._leaves[leaf] for leaf in request.open_leaves}
        self.choices = []
        for leaf, histogram in enumerate(
            histograms, len(request.parents) - request.n_new + 1
        ):
            parent = int(request.parents[leaf - 1])
            parent_total, test_indices, left_test_sums = self._leaves[parent]
            right_total, right_test_sums = self._sums(histogram, test_indices)
            left_test_sums -= right_test_sums
            self.choices += [
                self._open(
                    parent, parent_total - right_total, test_indices, left_test_sums
                ),
                self._open(leaf, right_total, test_indices, right_test_sums),
            ]

    def _sums(
        self, histogram: Tally, test_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a histogram's total sums and the sums of the rows that pass each given test."""
        sums = np.array(
            [quantised * unit for quantised, unit in zip(histogram.sums, _UNITS)]
        )
        prefix_sums = np.cumsum(sums, axis=1) - sums
        next_nonempty = np.arange(len(histogram.keys)).repeat(
            np.diff(histogram.keys, prepend=-1)
        )
        starts = next_nonempty.take(test_indices)
        ends = next_nonempty.take(self._next_term.take(test_indices))
        return sums[:, -1].copy(), prefix_sums.take(ends, axis=1) - prefix_sums.take(
            starts, axis=1
        )

    def _open(
        self,
        leaf: int,
        total: np.ndarray,
        test_indices: np.ndarray,
        right_sums: np.ndarray,
    ) -> SplitCandidate:
        valid = np.flatnonzero(
            np.minimum(right_sums[2], total[2] - right_sums[2]) >= MIN_LEAF_ROWS
        )
        test_indices = test_indices.take(valid)
        right_sums = right_sums.take(valid, axis=1)
        self._leaves[leaf] = total, test_indices, right_sums
        if not len(valid):
            return SplitCandidate(total)
        gains = _leaf_gain(right_sums) + _leaf_gain(total[:, None] - right_sums)
        best = gains.argmax()
        return SplitCandidate(
            total,
            float(gains[best] - _leaf_gain(total)),
            int(self._tests[test_indices[best]]),
        )


@dataclass(eq=False)
class _Node:
    leaf: int
    depth: int
    total: np.ndarray
    gain: float
    test: int
    children: tuple["_Node", ...] = ()


class GrowingTree:
    """Grows a tree leaf-wise (best first) from the candidates of a :class:`SplitSearch`.

    Evaluating any split takes a pass over the training data, so all leaves that may still be split
    can be batched into one request.
    """

    def __init__(self, root: SplitCandidate, max_depth: int):
        self._max_depth = max_depth if max_depth > 0 else MAX_LEAVES
        self._tried: list[_Node] = []
        self._root = self._node(0, 0, root)

    def request(self, max_splits: int) -> SplitRequest:
        """Request up to ``max_splits`` new splits to evaluate; none once the tree is complete."""
        # Further splits can only lower a leaf's rank, so a dropped leaf is never needed again.
        pending_nodes = [node for node in self._best_first() if not node.children]
        new_nodes = pending_nodes[:max_splits]
        self._tried += new_nodes
        splits = np.array([(node.leaf, node.test) for node in self._tried], np.int32)
        return SplitRequest(
            *splits.reshape(-1, 2).T,
            len(new_nodes),
            [node.leaf for node in pending_nodes],
        )

    def receive(self, candidates: list[SplitCandidate]) -> None:
        """Add child nodes from the split candidates computed for the last request."""
        child_pairs = list(batched(candidates, 2))
        for leaf, (left, right) in enumerate(
            child_pairs, len(self._tried) - len(child_pairs) + 1
        ):
            node = self._tried[leaf - 1]
            depth = node.depth + 1
            node.children = self._node(node.leaf, depth, left), self._node(
                leaf, depth, right
            )

    def finish(self, learning_rate: float) -> Tree:
        """Build the final tree, discarding evaluated splits that were outranked by better ones."""
        splits = list(self._best_first())
        leaves = [self._root]
        parents = []
        for node in splits:
            parents.append(leaves.index(node))
            leaves[parents[-1]] = node.children[0]
            leaves.append(node.children[1])

        def compute_values(nodes: list[_Node]) -> np.ndarray:
            sums = np.reshape([node.total for node in nodes], (-1, 3)).T
            return learning_rate * _optimal_leaf_value(sums)

        left, right = (
            compute_values([node.children[side] for node in splits]) for side in (0, 1)
        )
        tests = np.array([node.test for node in splits], np.int32)
        return Tree(
            np.array(parents, np.int32), tests, compute_values(leaves), right - left
        )

    def _best_first(self) -> Iterator[_Node]:
        leaves = [self._root]
        for _ in range(MAX_LEAVES - 1):
            if not leaves or leaves[-1].gain <= 0:
                return
            yield (best := leaves.pop())
            for child in best.children:
                insort(leaves, child, key=attrgetter("gain"))

    def _node(self, leaf: int, depth: int, candidate: SplitCandidate) -> _Node:
        return _Node(
            leaf,
            depth,
            *(
                candidate
                if depth < self._max_depth
                else SplitCandidate(candidate.total)
            ),
        )

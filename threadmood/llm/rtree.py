"""Similarity join over a bounded number of sets, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its token count per bucket. The
overlap of two sets is at most the sum of their element-wise minima, and the upper corner of a
bounding box gives an upper bound for all points inside it. See Zhang et al., "An Efficient
Framework for Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

FANOUT = 8
MIN_GROUPS, MAX_GROUPS = 16, 1024


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Return whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def to_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Count each set's token hashes by bucket. About one per token gives a nearly tight bound."""
    n_buckets = min(max(MIN_GROUPS, *map(len, sets)), MAX_GROUPS)
    return np.array(
        [np.bincount(hashes % n_buckets, minlength=n_buckets) for hashes in sets],
        np.int32,
    )


class RTree:
    """Bulk-loaded R-tree. Each node stores its bounding box's upper corner and minimum set size."""

    def __init__(self, points: np.ndarray):
        self.order = _sort_into_tiles(points, np.arange(len(points)))
        corners = points[self.order]
        min_sizes = points.sum(axis=1)[self.order]
        self.levels = [(corners, min_sizes)]
        while len(corners) > FANOUT:
            child_offsets = np.arange(0, len(corners), FANOUT)
            corners = np.maximum.reduceat(corners, child_offsets)
            min_sizes = np.minimum.reduceat(min_sizes, child_offsets)
            self.levels.insert(0, (corners, min_sizes))

    def search(self, point: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return indices of candidates whose similarity to ``point`` may meet the threshold."""
        size, nodes = point.sum(), np.zeros(1, int)
        for corners, min_sizes in self.levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(corners)]
            max_overlap = np.minimum(corners[nodes], point).sum(axis=1)
            nodes = nodes[
                meets_jaccard_threshold(
                    max_overlap,
                    size,
                    np.maximum(min_sizes[nodes], max_overlap),
                    threshold,
                )
            ]
        return self.order[nodes]


def _sort_into_tiles(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort point indices so that each subtree is a slab along the highest-variance dimension."""
    if len(indices) <= FANOUT:
        return indices
    slab_size = FANOUT
    while slab_size * FANOUT < len(indices):
        slab_size *= FANOUT
    split_dim = points[indices].var(axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    slabs = np.split(indices, range(slab_size, len(indices), slab_size))
    return np.concatenate([_sort_into_tiles(points, slab) for slab in slabs])


def find_similar(
    sets: Sequence[np.ndarray],
    threshold: Fraction,
    n_probes: int = 0,
    labels: np.ndarray | None = None,
) -> Iterator[tuple[int, int, float]]:
    """Yield the indices and Jaccard similarity of each pair of sets that meets the threshold.

    If ``n_probes`` is nonzero, join the first ``n_probes`` sets with the rest; otherwise self-join.
    Pairs with equal ``labels`` are skipped. The caller may mutate ``labels`` between results.
    """
    if n_probes == len(sets):
        return
    points = to_count_vectors(sets)
    labels = np.arange(len(sets)) if labels is None else labels
    tree = RTree(points[n_probes:])
    for probe, probe_set in enumerate(sets[: n_probes or None]):
        if (labels == labels[0]).all():
            return
        candidates = tree.search(points[probe], threshold) + n_probes
        for candidate in candidates[candidates > probe].tolist():
            if labels[probe] != labels[candidate]:
                overlap = len(
                    np.intersect1d(probe_set, sets[candidate], assume_unique=True)
                )
                if meets_jaccard_threshold(
                    overlap, len(probe_set), len(sets[candidate]), threshold
                ):
                    yield probe, candidate, overlap / (
                        len(probe_set) + len(sets[candidate]) - overlap
                    )


def merge_similar_labels(
    sets: Sequence[np.ndarray],
    labels: np.ndarray,
    threshold: Fraction,
    n_probes: int = 0,
) -> np.ndarray:
    """Merge the component labels of each pair of similar sets, keeping the smaller label.

    Pairs that already share a label skip verification, so each near-duplicate costs about one
    comparison.
    """
    labels = labels.copy()
    for probe, match, _ in find_similar(sets, threshold, n_probes, labels):
        min_label, max_label = sorted((labels[probe], labels[match]))
        labels[labels == max_label] = min_label
    return labels

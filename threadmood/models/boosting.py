"""Three-class gradient-boosted trees, trained on histograms aggregated with Spark.

Spark ML's boosted trees support only binary classification and have no L1 or L2 regularisation.
Here the examples are cached in blocks on the executors. Each pass aggregates softmax gradients by
term and bin for all open leaves of all three classes. The executors also cache the histograms and
search them for splits, so the driver receives only the best split for each leaf.

Training takes thousands of passes, so if the examples fit within ``max_local_bytes``, a single task
runs every pass and returns only the model. Both modes produce identical trees.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, cycle, islice
from typing import Any, ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, size, unwrap_udt

from threadmood.functions.sentiment import CLASSES
from threadmood.models import trees
from threadmood.models.sparse import SparseRows
from threadmood.models.tallies import Tally, sum_tallies, sum_tallies_by_group, narrow
from threadmood.models.trees import (
    LEVELS,
    SplitCandidate,
    GrowingTree,
    SplitRequest,
    Routing,
    SplitSearch,
    TermIndex,
    Tree,
)
from threadmood.session import configured, release_finished_jobs
from threadmood.settings import Settings
from threadmood.workspace import materialise, ship_package

MAX_LOCAL_BYTES = 64 * 2**20

_N_CLASSES = len(CLASSES)
_BYTES_PER_ROW, _BYTES_PER_CELL = 32, 12
_BATCHES_PER_BLOCK = 32
_TERMS_PER_GROUP = 256
_UPDATES_PER_LINEAGE = 20
_MERGE_FAN_IN = 16
_LOSS_STEP = 2.0**-44
_N_LOSS_SUMS = 5
# A serialised storage level would compress the pickles, forcing every pass to decompress them.
_AS_PICKLED = StorageLevel.MEMORY_AND_DISK_DESER
# The stored examples are already partitioned. Splitting files would add tasks to every pass.
_ONE_TASK_PER_FILE = dict.fromkeys(
    ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"), "1g"
)


class Losses(NamedTuple):
    """Mean log losses: weighted for training rows, unweighted for held-out rows."""

    n_train: int
    n_test: int
    train_loss: float | None
    test_loss: float | None


@dataclass(frozen=True)
class BoostedClassifier:
    """A tree ensemble with one tree per class per boosting round, ordered by round, then class."""

    forest: Sequence[Tree]

    learner: ClassVar[str] = "boosted"
    description: ClassVar[dict[str, Any]] = {
        "model_type": "gradient-boosted trees",
        "options": {
            "l1_penalty": trees.L1_PENALTY,
            "l2_penalty": trees.L2_PENALTY,
            "max_leaves": trees.MAX_LEAVES,
            "min_leaf_rows": trees.MIN_LEAF_ROWS,
        },
        "departures": [
            f"Splits lie between up to {trees.MAX_BINS} quantiles of a term's weights."
        ],
    }

    @classmethod
    def from_arrow(cls, table: pa.Table) -> "BoostedClassifier":
        """Load a classifier from a table produced by :meth:`to_arrow`."""
        return cls(
            [
                Tree(*fields)
                for fields in zip(*(table[name].to_numpy() for name in Tree._fields))
            ]
        )

    def to_arrow(self) -> pa.Table:
        """Convert to an Arrow table with one row per tree."""
        return pa.Table.from_pylist([tree._asdict() for tree in self.forest])

    def scores(self, features: SparseRows) -> np.ndarray:
        """Return raw scores with shape ``(n_classes, n_rows)``."""
        initial_scores = np.zeros((_N_CLASSES, features.n_rows))
        return _add_tree_scores(initial_scores, TermIndex.of(features), self.forest)

    def effects(self, features: SparseRows) -> np.ndarray:
        """Return term contributions per class: each split's score shift times the rows it moves."""
        index = TermIndex.of(features)
        effects = np.zeros((_N_CLASSES, features.n_terms))
        for tree, class_effects in zip(self.forest, cycle(effects)):
            n_moved = [len(rows) for rows in index.route(tree.parents, tree.tests)[1]]
            np.add.at(class_effects, tree.tests // LEVELS, tree.shifts * n_moved)
        return effects


def boost(
    examples: DataFrame, settings: Settings, max_local_bytes: int = MAX_LOCAL_BYTES
) -> tuple[BoostedClassifier, list[Losses]]:
    """Train on ``features``, ``category`` and ``weight``. Rows with weight 0 are held out.

    Returns the classifier, and the losses before the first boosting round and after each round.
    """
    ship_package(examples.sparkSession)
    unwrapped = examples.select(
        unwrap_udt("features").alias("features"), "category", "weight"
    )
    materialised = materialise(unwrapped, "examples")
    row_bytes = _BYTES_PER_ROW + _BYTES_PER_CELL * size("features.indices")
    n_bytes = materialised.agg(F.sum(row_bytes)).first()[0]
    if not n_bytes:
        raise ValueError("there are no rows to train on")
    if n_bytes > max_local_bytes:
        return _fit(_CachedBlocks(materialised), settings)

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _LocalBlock(pa.concat_batches(list(batches)))
        yield pa.record_batch({"fitted": [pickle.dumps(_fit(block, settings))]})

    (row,) = (
        materialised.coalesce(1).mapInArrow(fit_partition, "fitted binary").collect()
    )
    return pickle.loads(row.fitted)


def _fit(
    blocks: "_LocalBlock | _CachedBlocks", settings: Settings
) -> tuple[BoostedClassifier, list[Losses]]:
    forest, loss_curve = [], []
    try:
        for _ in range(settings.n_estimators):
            loss_curve.append(_mean_losses(blocks.losses()))
            new_trees = _grow_trees(blocks, settings)
            blocks.add(new_trees)
            forest += new_trees
        loss_curve.append(_mean_losses(blocks.losses()))
    finally:
        blocks.release()
    return BoostedClassifier(forest), loss_curve


def _grow_trees(
    blocks: "_LocalBlock | _CachedBlocks", settings: Settings
) -> list[Tree]:
    growing_trees = [
        GrowingTree(root, settings.max_depth) for (root,) in blocks.start()
    ]
    while True:
        requests = [tree.request(blocks.splits_per_pass) for tree in growing_trees]
        if not any(request.n_new for request in requests):
            return [tree.finish(settings.learning_rate) for tree in growing_trees]
        for tree, candidates in zip(
            growing_trees, blocks.answer(requests), strict=True
        ):
            tree.receive(candidates)


def _to_fixed_point(values: np.ndarray) -> Tally:
    """Encode values as a tally of integer and fixed-point fractional parts, keyed by index."""
    frac_parts, int_parts = np.modf(values)
    return Tally.of([int_parts, np.rint(frac_parts / _LOSS_STEP), np.ones(len(values))])


def _mean_losses(losses: Tally) -> Losses:
    int_parts, frac_parts, _ = losses.sums
    n_train, n_test, weight_sum, train_sum, test_sum = (
        int_parts + frac_parts * _LOSS_STEP
    ).tolist()
    train_loss = train_sum / weight_sum if n_train else None
    return Losses(
        int(n_train), int(n_test), train_loss, test_sum / n_test if n_test else None
    )


class _Block(NamedTuple):
    """Examples and their current scores. Row ``i`` has bins ``bins[offsets[i]:offsets[i + 1]]``.

    ``slopes`` holds each class's gradients and Hessians, quantised in ``GRADIENT_STEP`` units.
    """

    index: TermIndex
    n_bins: int
    offsets: np.ndarray
    bins: np.ndarray
    classes: np.ndarray
    weights: np.ndarray
    scores: np.ndarray
    slopes: np.ndarray | None = None
    losses: np.ndarray | None = None
    # Cached row routing for each class's current tree, as of this block copy's last request.
    routed: dict[int, Routing] | None = None

    @classmethod
    def of(cls, batch: pa.RecordBatch, tests: np.ndarray) -> "_Block":
        features = SparseRows.from_vectors(batch["features"])
        weights = batch["weight"].to_numpy()
        bins = np.searchsorted(tests, trees.strictest_tests(features), "right") - 1
        has_bin = np.append(tests // LEVELS, -1)[bins] == features.terms
        in_histogram = has_bin & (weights[features.rows] > 0)
        return cls(
            TermIndex.of(features).only(tests),
            len(tests),
            np.searchsorted(
                features.rows[in_histogram], np.arange(len(batch) + 1)
            ).astype(np.int32),
            narrow(bins[in_histogram]),
            np.searchsorted(CLASSES, batch["category"].to_numpy()).astype(np.int8),
            weights,
            np.zeros((_N_CLASSES, len(batch))),
        )

    def after(self, due: Sequence[Tree]) -> "_Block":
        scores = _add_tree_scores(self.scores, self.index, due)
        weights = self.weights
        is_train = weights > 0
        one_hot = self.classes == np.arange(_N_CLASSES)[:, None]
        logits = scores - scores.max(axis=0)
        log_probs = logits - np.log(np.exp(logits).sum(axis=0))
        probs = np.exp(log_probs)
        loss = -(log_probs * one_hot).sum(axis=0)
        losses = list(
            map(np.sum, (is_train, ~is_train, weights, loss * weights, loss[~is_train]))
        )

        # Scale the Hessian to compensate for updating all classes at once (Friedman, 2001).
        hessians = probs * (1 - probs) * _N_CLASSES / (_N_CLASSES - 1)
        slopes = np.stack([probs - one_hot, hessians], axis=1) * weights
        slopes = narrow(np.rint(slopes / trees.GRADIENT_STEP))
        return self._replace(
            scores=scores, slopes=slopes, losses=np.array(losses), routed={}
        )

    def roots(self) -> list[Tally]:
        """Build the root node histogram for each class."""
        entries = self.bins, np.diff(self.offsets), np.count_nonzero(self.weights)
        return [self._histogram(class_slopes, *entries) for class_slopes in self.slopes]

    def answer(self, requests: Sequence[SplitRequest]) -> list[Tally]:
        """Build the histograms requested by each tree, in class order."""
        histograms = []
        for class_idx, (parents, tests, n_new, _) in enumerate(requests):
            _, moved_rows = self.routed[class_idx] = self.index.route(
                parents, tests, self.routed.get(class_idx)
            )
            for rows in moved_rows[len(moved_rows) - n_new :]:
                slopes = self.slopes[class_idx].take(rows, axis=1)
                histograms.append(self._histogram(slopes, *self._cells(rows)))
        return histograms

    def _cells(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the bins, per-row bin counts and number of training rows for ``rows``."""
        ends = self.offsets.take(rows + 1)
        lengths = ends - self.offsets.take(rows)
        shifts = (ends - lengths.cumsum()).repeat(lengths)
        bins = self.bins.take(shifts + np.arange(len(shifts)))
        return bins, lengths, np.count_nonzero(self.weights.take(rows))

    def _histogram(
        self, slopes: np.ndarray, bins: np.ndarray, lengths: np.ndarray, n_rows: int
    ) -> Tally:
        bins, n_keys = bins.astype(np.intp), self.n_bins + 1
        sums = [
            np.bincount(bins, stat.repeat(lengths), n_keys)
            for stat in slopes.astype(float)
        ]
        sums.append(np.bincount(bins, minlength=n_keys))
        for bin_sums, total in zip(sums, (*slopes.sum(axis=1), n_rows)):
            bin_sums[-1] = total
        return Tally.of(sums)


class _LocalBlock:
    """A single in-process block, for datasets within the local size limit."""

    splits_per_pass = 1

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.tests = trees.choose_split_tests(*_count_strictest_tests(batch))
        self._block = _Block.of(batch, self.tests).after([])
        self._searches: list[SplitSearch] = []

    def add(self, new_trees: list[Tree]) -> None:
        self._block = self._block.after(new_trees)

    def losses(self) -> Tally:
        return _to_fixed_point(self._block.losses)

    def start(self) -> list[list[SplitCandidate]]:
        self._searches = [SplitSearch(self.tests, root) for root in self._block.roots()]
        return [search.choices for search in self._searches]

    def answer(self, requests: Sequence[SplitRequest]) -> list[list[SplitCandidate]]:
        histograms = iter(self._block.answer(requests))
        for search, request in zip(self._searches, requests):
            search.follow(request, list(islice(histograms, request.n_new)))
        return [search.choices for search in self._searches]

    def release(self) -> None:
        del self._block


class _CachedBlocks:
    """A materialised dataset of any size, cached on the executors and updated as trees are added.

    Scores can be recomputed from the examples and the trees, so nothing else is checkpointed. The
    lineage is periodically rebuilt from those two, which bounds recomputation after executor loss.
    Each class's split search is also cached, in the partition that receives its histograms.
    """

    splits_per_pass = trees.MAX_LEAVES

    def __init__(self, examples: DataFrame) -> None:
        self._spark = examples.sparkSession
        with configured(self._spark, _ONE_TASK_PER_FILE):
            serialised = examples.mapInArrow(_serialise_blocks, "batch binary").rdd
        batches = serialised.map(lambda row: pickle.loads(row.batch))
        # Broadcast the split tests; in a closure they would be resent with every dependent job.
        tests = self._tests = batches.context.broadcast(_choose_all_tests(examples))
        self._shared: list[Broadcast] = [tests]
        self._untrained = batches.map(lambda batch: _Block.of(batch, tests.value))
        self._forest: list[Tree] = []
        self._generations: list[RDD] = []
        self._searches: RDD | None = None
        self.add([])

    def add(self, new_trees: list[Tree]) -> None:
        self._end_searches()
        self._forest = self._forest + new_trees
        if len(self._forest) % (_UPDATES_PER_LINEAGE * _N_CLASSES) == 0:
            forest = self._untrained.context.broadcast(self._forest)
            self._shared.append(forest)
            blocks = self._untrained.map(lambda block: block.after(forest.value))
        else:
            blocks = self._generations[-1].map(partial(_Block.after, due=new_trees))
        self._generations.append(blocks.persist(_AS_PICKLED))

    def losses(self) -> Tally:
        block_losses = self._generations[-1].map(
            lambda block: [_to_fixed_point(block.losses)]
        )
        (total,) = sum_tallies(
            block_losses, 1, _N_LOSS_SUMS, _MERGE_FAN_IN, are_full=True
        )
        self._unpersist(keep=1)
        return total

    def start(self) -> list[list[SplitCandidate]]:
        tests = self._tests
        roots = self._histograms(_Block.roots, [1] * _N_CLASSES)
        return self._advance(
            roots.mapValues(lambda histograms: SplitSearch(tests.value, *histograms))
        )

    def answer(self, requests: Sequence[SplitRequest]) -> list[list[SplitCandidate]]:
        sizes = [request.n_new for request in requests]
        histograms = self._histograms(partial(_Block.answer, requests=requests), sizes)
        # Both RDDs are already partitioned by class, so this does not shuffle.
        combined = self._searches.union(histograms).partitionBy(_N_CLASSES, int)
        update_searches = partial(_follow, requests=requests)
        return self._advance(
            combined.mapPartitions(update_searches, preservesPartitioning=True)
        )

    def release(self) -> None:
        self._end_searches()
        self._unpersist(keep=0)
        for broadcast in self._shared:
            broadcast.destroy()

    def _histograms(
        self, histogram_fn: Callable[[_Block], list[Tally]], sizes: list[int]
    ) -> RDD:
        return sum_tallies_by_group(
            self._generations[-1].map(histogram_fn), sizes, _MERGE_FAN_IN
        )

    def _advance(self, searches: RDD) -> list[list[SplitCandidate]]:
        previous, self._searches = self._searches, searches.persist(_AS_PICKLED)
        try:
            return searches.values().map(lambda search: search.choices).collect()
        finally:
            if previous is not None:
                previous.unpersist()

    def _end_searches(self) -> None:
        if self._searches is not None:
            # Clean up now, or the shuffle files stay on disk until the driver's garbage collection.
            self._searches.unpersist().cleanShuffleDependencies()
            self._searches = None
            release_finished_jobs(self._spark)

    def _unpersist(self, keep: int) -> None:
        while len(self._generations) > keep:
            self._generations.pop(0).unpersist()


def _follow(
    pairs: Iterable[tuple[int, SplitSearch | list[Tally]]],
    requests: Sequence[SplitRequest],
) -> Iterator[tuple[int, SplitSearch]]:
    """Advance each split search by one request, given searches and histograms keyed by class."""
    searches, histograms = {}, {}
    for class_idx, value in pairs:
        (searches if isinstance(value, SplitSearch) else histograms)[class_idx] = value
    for class_idx, search in searches.items():
        search.follow(requests[class_idx], histograms[class_idx])
        yield class_idx, search


def _serialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_BLOCK):
        yield pa.record_batch({"batch": [pickle.dumps(pa.concat_batches(group))]})


def _count_strictest_tests(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count the feature values of training rows, grouped by the strictest split test they pass."""
    features = SparseRows.from_vectors(batch["features"])
    is_train = batch["weight"].to_numpy()[features.rows] > 0
    return np.unique(trees.strictest_tests(features)[is_train], return_counts=True)


def _choose_all_tests(examples: DataFrame) -> np.ndarray:
    """Select the dataset's split tests. Counts (up to ``LEVELS`` per term) stay on executors."""

    def count_tests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in batched(batches, _BATCHES_PER_BLOCK):
            yield pa.record_batch(
                list(_count_strictest_tests(pa.concat_batches(group))), ["test", "n"]
            )

    def select_tests(counts: pa.Table) -> pa.Table:
        sorted_counts = counts.sort_by("test")
        tests = trees.choose_split_tests(
            sorted_counts["test"].to_numpy(), sorted_counts["n"].to_numpy()
        )
        return pa.table({"test": tests})

    selected_tests = (
        examples.mapInArrow(count_tests, "test bigint, n bigint")
        .groupBy("test")
        .agg(F.sum("n").alias("n"))
        .withColumn("terms", floor(col("test") / (LEVELS * _TERMS_PER_GROUP)))
        .groupBy("terms")
        .applyInArrow(select_tests, "test int")
    )
    return np.sort(selected_tests.toArrow()["test"].to_numpy())


def _add_tree_scores(
    scores: np.ndarray, index: TermIndex, forest: Sequence[Tree]
) -> np.ndarray:
    updated_scores = scores.copy()
    for tree, class_scores in zip(forest, cycle(updated_scores)):
        class_scores += tree.predict(index)
    return updated_scores

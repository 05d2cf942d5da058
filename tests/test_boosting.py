import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from tests.support import SMALL_RESULT_BYTES
from threadmood.models import boosting, trees
from threadmood.models.boosting import BoostedClassifier, boost
from threadmood.models.sparse import SparseRows
from threadmood.settings import load_settings

N_TERMS = 220


@pytest.fixture(scope="module")
def data():
    """Generate binary term features. The last term is predictive only together with term 1."""
    rng = np.random.default_rng(2)
    features = rng.random((900, N_TERMS)) < 0.35
    features[:, 1] = rng.random(900) < 0.5
    labels = np.where(features[:, 0], 2 * (features[:, 1] ^ features[:, -1]), 1)
    labels = np.where(rng.random(900) < 0.1, rng.integers(0, 3, 900), labels)
    weights = np.array([2.0, 0.5, 1.5])[labels] * rng.uniform(0.9, 1.1, 900)
    return features, labels, weights * (np.arange(900) < 800)


@pytest.fixture(scope="module")
def settings(spark):
    return replace(
        load_settings(spark), n_estimators=14, max_depth=3, learning_rate=0.3
    )


def to_sparse_rows(matrix):
    return SparseRows(
        *matrix.shape, *matrix.nonzero(), matrix[matrix.nonzero()].astype(float)
    )


def examples(spark, matrix, labels, weights):
    vectors = [
        Vectors.sparse(len(row), np.flatnonzero(row), row[row > 0]) for row in matrix
    ]
    rows = zip(vectors, (labels - 1).tolist(), weights.tolist())
    return spark.createDataFrame(rows, ["features", "category", "weight"])


@pytest.fixture(scope="module")
def fitted(spark, data, settings):
    return boost(examples(spark, *data).repartition(3), settings)


def reference_boosting_scores(features, labels, weights, settings):
    """Compute Newton boosting scores using an exhaustive split search at every node."""

    def grow_tree(mask, gradient, hessian, depth):
        def leaf_value(node):
            total = gradient[node].sum()
            return math.copysign(max(abs(total) - 0.1, 0), -total) / (
                hessian[node].sum() + 0.1
            )

        def leaf_gain(node):
            return leaf_value(node) ** 2 * (hessian[node].sum() + 0.1)

        splits = [(mask & term, mask & ~term) for term in features.T]
        valid_splits = [
            pair for pair in splits if all((weights[s] > 0).sum() >= 20 for s in pair)
        ]
        best_split = max(
            valid_splits, key=lambda pair: sum(map(leaf_gain, pair)), default=[]
        )
        if depth == settings.max_depth or sum(map(leaf_gain, best_split)) <= leaf_gain(
            mask
        ):
            return mask * settings.learning_rate * leaf_value(mask)
        return sum(
            grow_tree(child, gradient, hessian, depth + 1) for child in best_split
        )

    scores = np.zeros((3, len(labels)))
    for _ in range(settings.n_estimators):
        for k, prob in enumerate(np.exp(scores) / np.exp(scores).sum(axis=0)):
            derivatives = (prob - (labels == k)) * weights, 1.5 * prob * (
                1 - prob
            ) * weights
            scores[k] += grow_tree(np.ones(len(labels), bool), *derivatives, 0)
    return scores.T


def test_boosting_matches_exhaustive_search(data, settings, fitted):
    classifier, loss_curve = fitted
    reloaded = BoostedClassifier.from_arrow(classifier.to_arrow())
    expected = reference_boosting_scores(*data, settings)
    np.testing.assert_allclose(
        reloaded.scores(to_sparse_rows(data[0])).T, expected, atol=1e-4
    )
    split_terms = (classifier.forest[0].tests // trees.LEVELS).tolist()
    assert split_terms[0] != N_TERMS - 1 and N_TERMS - 1 in split_terms

    _, labels, weights = data
    losses = (
        np.log(np.exp(expected).sum(axis=1)) - expected[np.arange(len(labels)), labels]
    )
    final_metrics = (
        800,
        100,
        np.average(losses, weights=weights),
        losses[weights == 0].mean(),
    )
    assert loss_curve[0] == pytest.approx((800, 100, math.log(3), math.log(3)))
    assert loss_curve[settings.n_estimators] == pytest.approx(final_metrics, abs=1e-4)


def test_trees_are_unaffected_by_distributed_training_or_holdout_labels(
    spark, data, settings, fitted, monkeypatch
):
    monkeypatch.setattr(boosting, "_UPDATES_PER_LINEAGE", 5)
    features, labels, weights = data
    relabelled_df = examples(spark, features, np.where(weights > 0, labels, 0), weights)
    retrained, _ = boost(relabelled_df.repartition(3), settings, max_local_bytes=0)
    assert retrained.to_arrow().equals(fitted[0].to_arrow())


def test_training_recovers_from_cache_eviction(
    spark, data, settings, fitted, monkeypatch
):
    original_request = trees.GrowingTree.request

    def unpersist_and_request(tree, limit):
        for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_request(tree, limit)

    monkeypatch.setattr(trees.GrowingTree, "request", unpersist_and_request)
    monkeypatch.setattr(boosting, "_MERGE_FAN_IN", 3)
    quick_settings = replace(settings, n_estimators=3)
    retrained, _ = boost(
        examples(spark, *data).repartition(6), quick_settings, max_local_bytes=0
    )
    assert retrained.to_arrow().equals(fitted[0].to_arrow()[:9])


def test_most_predictive_term_has_largest_effect(data, fitted):
    _, neutral_effects, _ = fitted[0].effects(to_sparse_rows(data[0]))
    assert neutral_effects.argmin() == 0


def test_split_thresholds_lie_between_observed_feature_values(spark, settings):
    labels = np.arange(90) % 3
    matrix = np.array([[0.61], [0.63], [0.65]])[labels]
    df = examples(spark, matrix, labels, np.ones(90))
    classifier, _ = boost(df, replace(settings, n_estimators=2))
    assert (classifier.scores(to_sparse_rows(matrix)).argmax(axis=0) == labels).all()


def test_tree_grows_leaf_wise_by_highest_gain(spark, data, settings):
    features, labels, weights = (values[:800] for values in data)
    unlimited_depth = replace(settings, n_estimators=1, max_depth=0)
    repeated = (np.concatenate([values] * 8) for values in (features, labels, weights))
    tree = boost(examples(spark, *repeated), unlimited_depth)[0].forest[0]
    stats = 8 * np.array([(1 / 3 - (labels == 0)) * weights, weights / 3, np.ones(800)])

    def find_best_split(mask):
        present = stats[:, mask] @ features[mask]
        total = stats[:, mask].sum(axis=1, keepdims=True)
        sums = present, total - present, total
        scores = [np.maximum(abs(g) - 0.1, 0) ** 2 / (h + 0.1) for g, h, _ in sums]
        gains = (scores[0] + scores[1] - scores[2]) * (
            np.minimum(sums[0], sums[1])[2] >= 20
        )
        return gains.max(), gains.argmax()

    leaves, expected = [np.ones(800, bool)], []
    while len(leaves) < trees.MAX_LEAVES:
        (gain, term), leaf = max(
            (find_best_split(mask), leaf) for leaf, mask in enumerate(leaves)
        )
        assert gain > 0
        leaves.append(leaves[leaf] & features[:, term])
        leaves[leaf] &= ~features[:, term]
        expected.append((leaf, term))
    assert list(zip(tree.parents, tree.tests // trees.LEVELS)) == expected


def test_job_results_stay_within_size_limit(
    spark, data, settings, fitted, result_sizes
):
    quick_settings = replace(settings, n_estimators=1)
    retrained, loss_curve = boost(
        examples(spark, *data).repartition(8), quick_settings, max_local_bytes=0
    )
    assert 0 < max(result_sizes) <= SMALL_RESULT_BYTES
    assert retrained.to_arrow().equals(fitted[0].to_arrow()[:3])
    np.testing.assert_allclose(loss_curve, fitted[1][:2], rtol=1e-12)


def test_finished_trees_do_not_leak_cached_rdds_or_shuffles(
    spark, data, settings, monkeypatch
):
    sc = spark.sparkContext._jsc.sc()
    original_add = boosting._CachedBlocks.add
    resource_counts = []

    def add_and_count(blocks, grown_trees):
        original_add(blocks, grown_trees)
        shuffles = sc.env().mapOutputTracker().shuffleStatuses()
        resource_counts.append((sc.getPersistentRDDs().size(), shuffles.size()))

    monkeypatch.setattr(boosting._CachedBlocks, "add", add_and_count)
    quick_settings = replace(settings, n_estimators=4)
    boost(examples(spark, *data).repartition(3), quick_settings, max_local_bytes=0)
    assert (np.diff(resource_counts[1:], axis=0) <= 0).all()

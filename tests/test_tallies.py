import numpy as np
import pytest

from tests.support import SMALL_RESULT_BYTES
from threadmood.models.tallies import Tally, sum_tallies, sum_tallies_by_group, narrow
from threadmood.workspace import ship_package


@pytest.mark.parametrize(
    "value", [0, 127, 128, -128, -129, 2**15, 2**31, -(2**31) - 1, 2**52]
)
def test_downcasting_preserves_values(value):
    assert narrow(np.array([0, value], float)).tolist() == [0, value]


@pytest.mark.parametrize("filled, n_tasks", [(0.01, 3), (0.01, 9), (0.9, 3), (0.9, 20)])
def test_totals_are_exact_and_within_result_size_limit(
    spark, result_sizes, filled, n_tasks
):
    ship_package(spark)
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 2**31, (7, 5, 3, 500)) * (
        rng.random((7, 5, 1, 500)) < filled
    )
    dense[:, :, 0] *= -1
    rdd = spark.sparkContext.parallelize(
        [list(map(Tally.of, block)) for block in dense], n_tasks
    )
    totals = sum_tallies(rdd, 5, 500, fan_in=16, are_full=False)
    for total, expected in zip(totals, dense.sum(axis=0), strict=True):
        actual = np.zeros_like(expected)
        actual[:, total.keys] = total.sums
        np.testing.assert_array_equal(actual, expected)
    assert max(result_sizes) <= SMALL_RESULT_BYTES


@pytest.mark.parametrize("n_tasks", [3, 9])
def test_grouped_totals_use_one_partition_per_group(spark, n_tasks):
    ship_package(spark)
    dense = np.random.default_rng(0).integers(1, 2**31, (7, 5, 3, 50))
    rdd = spark.sparkContext.parallelize(
        [list(map(Tally.of, block)) for block in dense], n_tasks
    )
    partitions = sum_tallies_by_group(rdd, [2, 0, 3], fan_in=2).glom().collect()
    expected = np.split(dense.sum(axis=0), [2, 2])
    assert [[group for group, _ in pairs] for pairs in partitions] == [[0], [1], [2]]
    for ((group, totals),) in partitions:
        assert (
            np.array([total.sums for total in totals]).tolist()
            == expected[group].tolist()
        )

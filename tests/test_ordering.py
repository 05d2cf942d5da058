import random
from collections import Counter
from itertools import groupby, islice

import pytest
from pyspark.sql.functions import col

from tests.support import make_timestamp, rows_of
from threadmood.operators import ordering


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one group key, and most share one timestamp."""
    rng = random.Random(3)
    groups = ["hot"] * 30 + [f"group {n}" for n in range(30)]
    times = [make_timestamp(microseconds=n) for n in [5] * 20 + list(range(10))]
    return [
        (rng.choice(groups), rng.choice(times), n, rng.randint(-5, 5))
        for n in range(4000)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "name string, at timestamp, id int, amount int")


@pytest.mark.parametrize("rows_per_slice", [50, 100_000])
def test_running_totals_match_sequential_sum(rows, frame, rows_per_slice):
    expected, totals = {}, Counter()
    for name, _, row_id, amount in sorted(rows):
        totals[name] += amount
        expected[row_id] = totals[name]
    slices = ordering.sample_range_slices(frame, ["name", "at", "id"], rows_per_slice)
    amounts = {"sum": col("amount")}
    totals_df = ordering.add_running_totals(
        frame, ["name"], ["at", "id"], amounts, slices
    )
    assert sorted(rows_of(totals_df.select("id", "sum"))) == sorted(expected.items())


def test_range_slices_split_skewed_group(frame):
    slices = ordering.sample_range_slices(
        frame, ["name", "at", "id"], rows_per_slice=50
    )
    assert (
        max(size for _, size in rows_of(frame.groupBy(slices.alias("slice")).count()))
        < 500
    )


@pytest.mark.parametrize("k", [3, 1500], ids=["limited early", "in heats"])
def test_top_k_per_group_keeps_first_k_rows(rows, frame, k):
    expected = [
        (*row, rank)
        for _, group_rows in groupby(sorted(rows), key=lambda row: row[0])
        for rank, row in enumerate(islice(group_rows, k), 1)
    ]
    top_k_df = ordering.top_k_per_group(frame, ["name"], ["at", "id"], k, "place")
    assert sorted(rows_of(top_k_df)) == expected

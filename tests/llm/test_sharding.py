from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import EDGE_CASE_ROWS, collect_by_doc_id
from tests.support import rows_of
from threadmood.llm import queries
from threadmood.llm.sharding import (
    assign_shards,
    uniform_shard_weights,
    rendezvous_shard,
    write_shards,
)


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in assignments:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        rows_of(
            spark.range(60_000)
            .groupBy(rendezvous_shard("id", {0: 1, 5: 2, 9: 3}))
            .count()
        )
    )
    assert counts == pytest.approx({0: 10_000, 5: 20_000, 9: 30_000}, rel=0.03)


def test_changing_one_shard_moves_only_rows_into_or_out_of_it(spark):
    layouts = (
        uniform_shard_weights(10),
        uniform_shard_weights(11),
        uniform_shard_weights(9),
        uniform_shard_weights(10) | {3: 2.0},
    )
    shards_df = spark.range(22_000).select(
        [rendezvous_shard("id", weights) for weights in layouts]
    )
    rows = rows_of(shards_df.toDF("old", "grown", "shrunk", "heavier"))
    assert all(
        scaled_out in (old, 10) and reweighted in (old, 3)
        for old, scaled_out, _, reweighted in rows
    )
    assert all(scaled_in == old for old, _, scaled_in, _ in rows if old != 9)
    assert sum(scaled_out == 10 for _, scaled_out, _, _ in rows) == pytest.approx(
        2000, rel=0.1
    )


def test_shard_assignment_is_independent_of_partitioning_and_key_width(spark):
    long_df = spark.range(5000)
    int_df = spark.range(5000).selectExpr("int(id) AS id").repartition(7)
    long_rows, repartitioned_rows, int_rows = (
        sorted(rows_of(assign_shards(df, uniform_shard_weights(3), "id")))
        for df in (long_df, long_df.repartition(5), int_df)
    )
    assert long_rows == repartitioned_rows and [row[:2] for row in long_rows] == [
        row[:2] for row in int_rows
    ]
    assert_contiguous_slots(row[1:] for row in long_rows)


def test_assign_shards_handles_edge_case_rows(odd_docs, no_docs):
    sharded_df = assign_shards(odd_docs, uniform_shard_weights(2), ties=["text"])
    assert sorted(sharded_df.columns) == sorted(odd_docs.columns)
    assert Counter(
        rows_of(sharded_df.select("doc_id", "text", "lang", "source"))
    ) == Counter(EDGE_CASE_ROWS)
    assert_contiguous_slots(rows_of(sharded_df.select("shard", "slot")))
    assert assign_shards(no_docs, uniform_shard_weights(2)).collect() == []


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("inf")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), uniform_shard_weights(2), "id"),
        f"{tmp_path}/out",
        100,
    )
    (file,) = tmp_path.glob("out/shard=1/part=1/*.parquet")
    assert pq.read_table(file)["slot"].to_pylist() == list(range(100, 200))
    assert spark.read.parquet(f"{tmp_path}/out").count() == 500


def test_shards_every_document_in_sample_corpus(spark, sample_data, sample_docs):
    rows = collect_by_doc_id(queries.document_shards(spark, sample_data))
    expected_sizes = {
        doc["doc_id"]: len(doc["text"].encode()) + 8 for doc in sample_docs
    }
    assert {n: row["size"] for n, row in rows.items()} == expected_sizes
    assert {row["shard"] for row in rows.values()} == set(range(24))
    assert all(row["grown_shard"] in (row["shard"], 24) for row in rows.values())
    assert_contiguous_slots((row["shard"], row["slot"]) for row in rows.values())

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    spark_partition_id,
    xxhash64,
)

from tests.llm.support import split_words
from tests.support import rows_of
from threadmood.llm import joins
from threadmood.llm.batches import slice_by_bytes
from threadmood.llm.components import connected_components
from threadmood.llm.words import Words
from threadmood.operators.skew import salted_lookup


@settings(database=None, deadline=None)
@given(st.lists(st.text("ab \n\x0b\x1c\xa0é😀", max_size=12), min_size=2, max_size=6))
def test_word_split_matches_regex_on_sliced_batch(texts):
    words = Words.split(pa.array(texts)[1:])
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    words_per_text = [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == [split_words(text) for text in texts[1:]]


def test_slices_respect_byte_limit_except_for_oversized_text():
    texts = pa.array(["aaa", "bb", "", "cccccccccc", "d"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_by_bytes(texts, 5)
    ]
    assert batches == [["aaa", "bb", ""], ["cccccccccc"], ["d"]]


@pytest.mark.parametrize("size", [1, 3000, 10**6])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(50_000)
    expected = rows_of(df.orderBy(xxhash64("id")))[:size]
    assert rows_of(joins.bounded_sample(df, "id", size)) == expected


def test_salted_lookup_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(30_000).withColumn("key", expr("if(id % 3 = 0, -1, id)"))
    joined_df = salted_lookup(df, df.groupBy("key").count(), "key", "count", "id")
    assert dict(rows_of(joined_df.groupBy("count").agg(count("id")))) == {
        1: 20_000,
        10_000: 10_000,
    }
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(col("key") == -1)
    )
    assert max(n for _, n in rows_of(partition_counts_df)) < 5_000


@pytest.mark.parametrize("sieve_words", [1, 2**20])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, sieve_words):
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    unmatched, candidates = map(
        rows_of,
        joins.split_by_bloom_filter(spark.range(3000), spark.range(0, 3000, 3), "id"),
    )
    assert sorted(unmatched + candidates) == [(n,) for n in range(3000)]
    assert all(n % 3 for (n,) in unmatched)
    assert len(unmatched) > 1990 if sieve_words > 1 else not unmatched


@pytest.mark.parametrize("edges_per_task", [60, 10**6])
def test_connected_components_on_path_star_and_pair_graphs(spark, edges_per_task):
    path = random.Random(0).sample(range(200), 200)
    star = [(999, leaf) for leaf in range(300, 400)]
    edges = [*zip(path, path[1:]), *star, (-5, -7), (-7, -5), (500, 500)]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), edges_per_task
    )
    expected = dict.fromkeys(path, 0) | dict.fromkeys([999, *range(300, 400)], 300)
    assert dict(rows_of(components_df)) == expected | {-5: -7, -7: -7}

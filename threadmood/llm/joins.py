"""Skew-resistant helpers for Bloom filtering, sampling and partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    xxhash64,
    zeroifnull,
)

from threadmood.operators.ordering import MAX_SLICES
from threadmood.operators.skew import get_shuffle_partitions
from threadmood.workspace import materialise

SIEVE_WORDS = 2**20


def max_total_slices(df: DataFrame) -> int:
    """Return the slice limit for running totals across all groups: a few per shuffle partition."""
    return min(4 * get_shuffle_partitions(df), MAX_SLICES)


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash monotonically to the open interval (0, 1)."""
    return (shiftright(hash_value, 12) + 2**51 + 0.5) / 2**52


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes, or all rows if there are fewer.

    Rows are pre-filtered so that each task does not send ``size`` rows to the final sort task.
    """
    key_hash = xxhash64(key)
    fraction = (1.1 * size + 200) / max(df.count(), 1)
    return (
        df.filter(hash_to_unit_interval(key_hash) < fraction)
        .orderBy(key_hash)
        .limit(size)
    )


def with_row_numbers(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``row_no`` and materialise the result to keep it stable across task retries."""
    return materialise(df.withColumn("row_no", monotonically_increasing_id()), name)


def split_by_bloom_filter(
    df: DataFrame, filter_keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely not in ``filter_keys`` and possible matches.

    ``df`` is not shuffled. The Bloom filter has a fixed size, so more keys only increase the false
    positive rate.
    """
    word_index = shiftright(xxhash64(key), 6).bitwiseAND(SIEVE_WORDS - 1)
    bit_index = xxhash64(key).bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    bloom_filter = filter_keys.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("word"), "left")
    might_contain = zeroifnull("bits").bitwiseAND(bit_mask) != 0
    return joined.filter(~might_contain).select(df.columns), joined.filter(
        might_contain
    ).select(df.columns)

"""Weighted rendezvous hashing, which minimises data movement when shards or weights change."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    floor,
    lit,
    log,
    struct,
    transform,
    xxhash64,
)

from threadmood.functions.arrays import nested_literal
from threadmood.llm.joins import max_total_slices, hash_to_unit_interval
from threadmood.operators.ordering import add_running_totals


def uniform_shard_weights(n_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``n_shards - 1``."""
    return dict.fromkeys(range(n_shards), 1.0)


def rendezvous_shard(key: Column | str, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for a key. Shards get keys in proportion to their weights.

    A score depends only on the key, shard ID and shard weight. Adding a shard or raising its weight
    only moves rows into that shard, and removing a shard only reassigns its own rows. Keys are
    hashed as strings, so widening the key type moves no rows. Equal keys map to the same shard, as
    do all null keys.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    shards = [
        {"shard": shard, "weight": float(weight)} for shard, weight in weights.items()
    ]
    string_key = (col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: Column) -> Column:
        uniform_hash = hash_to_unit_interval(xxhash64(string_key, shard["shard"]))
        return struct(
            -shard["weight"] / log(uniform_hash), shard["shard"].alias("shard")
        )

    scores = transform(
        nested_literal(shards, "array<struct<shard:int,weight:double>>"), score_shard
    )
    return array_max(scores)["shard"]


def assign_shards(
    df: DataFrame,
    weights: Mapping[int, float],
    key: str = "doc_id",
    ties: Sequence[str] = (),
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` in pseudorandom order.

    Slots are numbered in hash-range slices, so no single task has to process a whole shard. If keys
    are not unique, pass tie-breaker columns in ``ties`` to order those rows deterministically and
    distribute them across tasks. Duplicate rows each get their own slot. Existing ``shard`` and
    ``slot`` columns are replaced; all others pass through, including nulls. Empty input returns no
    rows.
    """
    sharded_df = df.select(
        struct("*").alias("row"),
        rendezvous_shard(key, weights).alias("shard"),
        xxhash64(key, *ties).alias("place"),
        struct(key, *ties).alias("identity"),
    )
    slice_id = floor(
        hash_to_unit_interval(col("place"))
        * max(max_total_slices(df) // len(weights), 1)
    )
    numbered_df = add_running_totals(
        sharded_df, ["shard"], ["place", "identity"], {"n": lit(1)}, slice_id
    )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (col("n") - 1).alias("slot"),
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write :func:`assign_shards` output to a new directory, partitioned as ``shard=n/part=m``.

    Each partition contains one Parquet file of consecutive slots in ascending order.
    """
    if "part" in map(str.lower, sharded_df.columns):
        raise ValueError(
            "the folders are named by 'part', so no column may have that name"
        )
    (
        sharded_df.withColumn("part", floor(col("slot") / rows_per_file))
        .repartition("shard", "part")
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(path)
    )

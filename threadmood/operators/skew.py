"""Salted joins that keep partitions balanced when join keys are skewed.

Each row of a hot key is assigned one of several salts, and the matching lookup row is replicated
for every salt. The choice of hot keys affects only the distribution of work, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT = 500
MAX_HOT_KEYS = 20_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(key_counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the most frequent keys and their ``n_salts``, with a broadcast hint.

    A key excluded by the limit accounts for at most ``1 / MAX_HOT_KEYS`` of all rows.
    """
    n_salts = least(
        ceil(col(count_col) / ROWS_PER_SALT), lit(get_shuffle_partitions(key_counts))
    )
    hot_keys = key_counts.filter(col(count_col) > ROWS_PER_SALT).orderBy(
        desc(count_col), key
    )
    return broadcast(hot_keys.limit(MAX_HOT_KEYS).select(key, n_salts.alias("n_salts")))


def hash_salt(spread_by: str) -> Column:
    """Hash the ``spread_by`` column to a salt in the range ``[0, n_salts)``."""
    return pmod(xxhash64(spread_by), "n_salts")


def explode_salts() -> Column:
    """Replicate a row once per salt in the range ``[0, n_salts)``."""
    return explode(sequence(lit(0), col("n_salts") - 1))


def salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, spread_by: str
) -> DataFrame:
    """Join ``df`` to a lookup table of any size, salting hot keys by the ``spread_by`` column.

    ``lookup`` must have one row per key, with that key's row count in ``count_col``.
    """
    hot_keys = find_hot_keys(lookup, key, count_col)
    df = _with_salt(df, hot_keys, key, hash_salt(spread_by))
    return df.join(
        _with_salt(lookup, hot_keys, key, explode_salts()), [key, "salt"]
    ).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`salted_lookup`, but without precomputed row counts.

    Supports inner joins and all left join types. Counting keys takes an extra scan of ``df``.
    Keys are counted by hash, so the broadcast size is independent of key length and null keys
    are salted like any other.
    """
    df, lookup = (side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup))
    hot_keys = find_hot_keys(df.groupBy("_hash").count(), "_hash", "count")
    df = _with_salt(df, hot_keys, "_hash", hash_salt(spread_by)).drop("_hash")
    lookup = _with_salt(lookup, hot_keys, "_hash", explode_salts()).drop("_hash")
    return df.join(lookup, [*keys, "salt"], how).drop("salt")


def _with_salt(df: DataFrame, hot_keys: DataFrame, key: str, salt: Column) -> DataFrame:
    df = df.join(hot_keys, key, "left").fillna({"n_salts": 1})
    return df.withColumn("salt", salt).drop("n_salts")

"""Skew-tolerant ranking and running totals within groups.

A plain window sends each group to a single task. These operators bound the number of rows that
one task receives from a group.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from threadmood.functions.arrays import nested_literal
from threadmood.functions.times import TIMESTAMP_OPTIONS

ROWS_PER_SLICE = 10_000
MAX_SLICES = 20_000
MAX_TOP_K_CANDIDATES = 1_000_000


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so a group's task receives at most ``k`` rows
    from each input partition. If that is still too many, or ``k`` is too large for this
    optimisation, each group is first reduced to the top ``k`` rows per salt bucket.
    """

    def select_top_k(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        return candidates_df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)

    conf = df.sparkSession.conf
    has_limit_pushdown = k <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if (
        not has_limit_pushdown
        or k * int(conf.get("spark.sql.shuffle.partitions")) > MAX_TOP_K_CANDIDATES
    ):
        salt = pmod(xxhash64(*df.columns), lit(max(MAX_TOP_K_CANDIDATES // k, 2)))
        df = select_top_k(df, *group_cols, salt).drop(rank_col)
    return select_top_k(df, *group_cols)


def sample_range_slices(
    df: DataFrame, sort_cols: Sequence[str], rows_per_slice: int = ROWS_PER_SLICE
) -> Column | None:
    """Return a slice ID expression that range-partitions rows by ascending ``sort_cols``.

    Boundaries come from a bounded sample of ``df``, so slices are similar in size and a large group
    spans many of them. They affect only how work is distributed, never the result, and can be
    sampled from any cheap table with a similar distribution. Returns None if all rows fit into one
    slice.
    """
    n_rows = df.count()
    n_boundaries = min(n_rows // rows_per_slice, MAX_SLICES)
    if n_boundaries == 0:
        return None
    sort_key = struct(*sort_cols)
    keys_df = df.select(*sort_cols)
    sample_df = keys_df.sample(fraction=n_boundaries / n_rows, seed=0)
    sample_df = sample_df.select(to_json(sort_key, TIMESTAMP_OPTIONS))
    sampled_keys = [json.loads(row[0]) for row in sample_df.collect()]
    boundaries = sort_array(
        nested_literal(sampled_keys, f"array<{keys_df.schema.simpleString()}>")
    )
    steps = [2**power for power in reversed(range(len(sampled_keys).bit_length()))]

    def bisect_step(acc: Column, step: Column) -> Column:
        return when(get(boundaries, acc + step - 1) <= sort_key, acc + step).otherwise(
            acc
        )

    return aggregate(nested_literal(steps, "array<int>"), lit(0), bisect_step)


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    measures: Mapping[str, Column],
    slice_id: Column | None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each of ``measures``.

    ``slice_id`` must divide the rows, sorted by the group and order columns, into a bounded number
    of ascending ranges, as :func:`sample_range_slices` does. Each slice of a group is summed
    independently and then offset by the total of the preceding slices.
    """

    def add_cumulative_sums(
        input_df: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return input_df.withColumns(
            {name: F.sum(expr).over(window) for name, expr in measures.items()}
        )

    if slice_id is None:
        return add_cumulative_sums(df, group_cols)

    slice_keys = [*group_cols, "_slice"]
    sliced_df = df.withColumn("_slice", slice_id)
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in measures)
    )
    # Only a group that spans a slice boundary needs an offset: at most one row per slice.
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            struct(*slice_keys), when(count("*").over(preceding_window) > 0, offsets)
        )
        .toDF("_keys", "_carry")
        .dropna(subset="_carry")
    )
    return (
        add_cumulative_sums(sliced_df, slice_keys)
        .join(broadcast(offsets_df), struct(*slice_keys) == col("_keys"), "left")
        .withColumns(
            {name: col(name) + zeroifnull(f"_carry.{name}") for name in measures}
        )
        .drop("_slice", "_keys", "_carry")
    )


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    sample_source_df: DataFrame | None = None,
) -> DataFrame:
    """Number the rows of each group from 1, in ascending order of ``order_cols``.

    ``sample_source_df`` is an optional cheaper table with the same group and order columns, used
    to sample the slice boundaries.
    """
    slice_id = sample_range_slices(
        df if sample_source_df is None else sample_source_df, [*group_cols, *order_cols]
    )
    return add_running_totals(
        df, group_cols, order_cols, {output_col: lit(1)}, slice_id
    )

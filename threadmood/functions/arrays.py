"""Row-level array and map expressions that require no shuffle."""

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_repeat,
    arrays_zip,
    coalesce,
    crc32,
    explode,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

_KEYS_PER_BUCKET = 2


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` references it.

    Spark does not eliminate common subexpressions across lambdas, so an expression referenced
    inside one is re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def explode_non_null(value: Column) -> Column:
    """Select ``value`` and drop the rows where it is null.

    A filter would evaluate the expression twice, because Spark pushes it below the projection.
    """
    return explode(array_compact(array(value)))


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid one Py4J call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def dictionary(
    entries: Mapping[str, Any], value_type: str
) -> Callable[[Column], Column]:
    """Build a lookup function from a mapping of bounded size. Unknown keys return null.

    Unlike a join, the lookup can be applied to array elements. Spark map lookups are linear
    scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(entries) // _KEYS_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    hash_table = nested_literal(buckets, f"array<map<string,{value_type}>>")

    def lookup(key: Column) -> Column:
        bucket_index = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return try_element_at(hash_table[bucket_index], key)

    return lookup


def count_elements(items: Column) -> Column:
    """Count the occurrences of each distinct array element, returning ``(item, n)`` structs.

    The array must not contain nulls. If the input is sorted, so is the result.
    """

    def count(values: Column) -> Column:
        ones = array_repeat(lit(1), size(values))
        unit_counts = arrays_zip(values.alias("item"), ones.alias("n"))
        all_distinct = size(array_distinct(values)) == size(values)
        return when(all_distinct, unit_counts).otherwise(
            let(sort_array(values), _run_length_encode)
        )

    return let(items, count)


def _run_length_encode(ordered: Column) -> Column:
    def get_run_end_index(item: Column, index: Column) -> Column:
        return when(~item.eqNullSafe(get(ordered, index + 1)), index)

    def encode_runs(run_ends: Column) -> Column:
        return transform(
            run_ends,
            lambda end, run_index: struct(
                ordered[end].alias("item"),
                (end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias("n"),
            ),
        )

    return let(array_compact(transform(ordered, get_run_end_index)), encode_runs)

"""Sparse per-key sums and their aggregation over an RDD in bounded memory."""

import math
from collections.abc import Iterator, Sequence
from itertools import batched, islice
from typing import NamedTuple

import numpy as np
from pyspark import RDD

# Maximum size of one job's result on the driver, regardless of its task or row count.
MAX_RESULT_BYTES = 64 * 2**20

_MOST_BYTES_PER_KEY = 28


def narrow(numbers: np.ndarray) -> np.ndarray:
    """Downcast integer values to the smallest signed dtype that can hold them."""
    signed_bound = min(int(numbers.min(initial=0)), -int(numbers.max(initial=0)) - 1)
    return numbers.astype(np.min_scalar_type(signed_bound), copy=False)


class Tally(NamedTuple):
    """Integer-valued sums per key, sorted by key. The last array in ``sums`` holds row counts."""

    keys: np.ndarray
    sums: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, dense_sums: Sequence[np.ndarray]) -> "Tally":
        """Build a tally from dense sums, keeping the last key and any with a non-zero row count."""
        key_mask = dense_sums[-1] != 0
        key_mask[-1] = True
        keys = np.flatnonzero(key_mask)
        return cls(keys, tuple(array.take(keys) for array in dense_sums))

    @property
    def nbytes(self) -> int:
        """The total size of all arrays in bytes."""
        return sum(array.nbytes for array in (self.keys, *self.sums))


def _merge_tallies(whole: Tally, *others: Tally) -> Tally:
    """Sum tallies by key and downcast the result to the smallest dtypes that fit."""
    if others:
        keys, sums = zip(whole, *others)
        all_keys = np.concatenate(keys, dtype=np.intp)
        all_sums = (np.concatenate(arrays, dtype=float) for arrays in zip(*sums))
        whole = Tally.of([np.bincount(all_keys, values) for values in all_sums])
    return Tally(narrow(whole.keys), tuple(map(narrow, whole.sums)))


def _sum_partition(partition: Iterator[list[Tally]]) -> list[Tally]:
    acc = list(map(_merge_tallies, next(partition, [])))
    for tallies in partition:
        acc = list(map(_merge_tallies, acc, tallies))
    return acc


def sum_tallies(
    rdd: RDD, n_tallies: int, n_keys: int, fan_in: int, are_full: bool
) -> list[Tally]:
    """Sum lists of ``n_tallies`` tallies element-wise. Each tally has at most ``n_keys`` keys.

    With at most ``fan_in`` partitions, partial sums are collected directly if each fits its share
    of ``MAX_RESULT_BYTES``. Otherwise they are reduced on the executors and collected in batches.
    ``are_full`` indicates that nearly all keys are present, so the size is known in advance.
    """
    n_partitions = rdd.getNumPartitions()
    dense_bytes = n_keys * _MOST_BYTES_PER_KEY
    max_task_bytes = MAX_RESULT_BYTES // n_partitions

    def sum_within_limit(
        partition: Iterator[list[Tally]],
    ) -> Iterator[list[Tally] | None]:
        tallies = _sum_partition(partition)
        yield (
            tallies
            if sum(tally.nbytes for tally in tallies) <= max_task_bytes
            else None
        )

    if n_partitions <= fan_in and not (
        are_full and n_tallies * dense_bytes > max_task_bytes
    ):
        partial_sums = rdd.mapPartitions(sum_within_limit).collect()
        if None not in partial_sums:
            return list(map(_merge_tallies, *filter(None, partial_sums)))
        del partial_sums

    tallies_per_job = max(MAX_RESULT_BYTES // dense_bytes, 1)
    indexed_sums = rdd.mapPartitions(
        lambda partition: enumerate(_sum_partition(partition))
    )
    # Use each tally's list index as its partition ID.
    totals = indexed_sums.reduceByKey(_merge_tallies, n_tallies, int).values()
    partition_batches = batched(range(n_tallies), tallies_per_job)
    return [
        total
        for ids in partition_batches
        for total in rdd.context.runJob(totals, iter, list(ids))
    ]


def sum_tallies_by_group(rdd: RDD, group_sizes: Sequence[int], fan_in: int) -> RDD:
    """Sum lists of tallies element-wise, leaving the totals on the executors.

    Each list is split according to ``group_sizes``. Partition ``i`` produces a single
    ``(i, totals)`` pair for group ``i``, buffering at most ``fan_in`` tasks' sums at a time.
    """

    def sum_and_split(
        partition: Iterator[list[Tally]],
    ) -> Iterator[tuple[int, list[Tally]]]:
        if tallies := _sum_partition(partition):
            remaining = iter(tallies)
            yield from enumerate(list(islice(remaining, size)) for size in group_sizes)

    def merge_group(
        pairs: Iterator[tuple[int, list[Tally]]],
    ) -> list[tuple[int, list[Tally]]]:
        acc = []
        for batch in batched(pairs, fan_in):
            group_ids, tally_lists = zip(*acc, *batch)
            acc = [(group_ids[0], list(map(_merge_tallies, *tally_lists)))]
        return acc

    grouped = rdd.mapPartitions(sum_and_split).partitionBy(len(group_sizes), int)
    return grouped.mapPartitions(merge_group, preservesPartitioning=True)

"""Deduplication and batching of incoming rows, which may be delivered more than once."""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from threadmood.sources import files
from threadmood.workspace import new_shared_path


def deduplicate_by_id(
    df: DataFrame, id_col: str, *value_cols: Column | str
) -> DataFrame:
    """Select the ID and the given columns, dropping duplicate deliveries.

    Rows with the same ID are assumed identical, so projecting first limits the shuffle to the
    selected columns.
    """
    return df.select(id_col, *value_cols).distinct()


def deduplicate_stream(stream_df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Deduplicate a stream on ``key_cols``, keeping the first row for each key.

    Streaming deduplication runs only after the shuffle, which sends all copies of a row to one
    task, so each Arrow batch is deduplicated map-side first. State is kept indefinitely, since a
    row arriving after its key was evicted would have to be dropped or risk being counted twice.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(batch.select(key_cols)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = keys.group_by(key_cols, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        key_cols
    )


def split_into_work_units(
    df: DataFrame, id_col: str, max_rows: int, rows_per_unit: int
) -> list[DataFrame]:
    """Hash-partition a DataFrame of at most ``max_rows`` rows into similarly sized work units.

    Multiple units are written as partitioned Parquet in one pass, so each reads only its own rows.
    """
    n_units = math.ceil(max_rows / rows_per_unit)
    if n_units <= 1:
        return [df]
    spark = df.sparkSession
    staging_dir = new_shared_path(df.sparkSession, "units")
    bucketed_df = df.withColumn("unit", pmod(xxhash64(id_col), lit(n_units)))
    bucketed_df.hint("rebalance", "unit").write.partitionBy("unit").parquet(staging_dir)
    paths = [f"{staging_dir}/unit={unit}" for unit in range(n_units)]
    return [
        spark.read.schema(df.schema).parquet(p) for p in paths if files.exists(spark, p)
    ]


class Arrivals(NamedTuple):
    """A table's row count and the arrival time range of ``column``, in epoch microseconds."""

    column: str
    n_rows: int
    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, timestamp_col: str = "received_at") -> "Arrivals":
        """Compute the row count and the earliest and latest timestamps of a DataFrame."""
        micros = unix_micros(timestamp_col)
        stats_df = df.agg(
            count("*"), zeroifnull(F.min(micros)), zeroifnull(F.max(micros))
        )
        return cls(timestamp_col, *stats_df.first())

    def periods(self, n_periods: int) -> list[Column]:
        """Return predicates that divide the rows into equal-length periods, earliest first.

        Every row matches exactly one. Predicate pushdown lets the scan skip other periods' files.
        """
        boundaries = [
            self.first + (self.last - self.first) * i // n_periods
            for i in range(1, n_periods)
        ]
        at_or_after = [
            col(self.column) >= timestamp_micros(lit(boundary))
            for boundary in boundaries
        ]
        return [
            start & ~end
            for start, end in pairwise([lit(True), *at_or_after, lit(False)])
        ]

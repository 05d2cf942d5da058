"""File stream sources, streaming query execution and archive replay."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from threadmood.functions.times import TIMESTAMP_OPTIONS
from threadmood.operators.deliveries import Arrivals
from threadmood.session import apply_defaults, configured
from threadmood.sources import files
from threadmood.sources.stored import ManifestTable
from threadmood.sources.tables import SCHEMAS, get_overwrite_writer

# Session settings override these defaults. RocksDB is used because state that tracks every ID
# must be stored on disk.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_MIN_MICRO_BATCHES = 3
_ROWS_PER_MICRO_BATCH = 500_000_000

# Each state partition writes files in every micro-batch, so use fewer for small archives.
_MIN_STATE_PARTITIONS = 3
_ROWS_PER_STATE_PARTITION = 50_000

_start_lock = threading.Lock()


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory that receives new data files for one input table."""

    path: str
    table: str
    file_format: str = "parquet"

    def watch(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the directory recursively as a stream, using the table's declared schema."""
        apply_defaults(spark)
        files.make_folder(spark, self.path)
        reader = spark.readStream.format(self.file_format).schema(SCHEMAS[self.table])
        return reader.load(
            self.path, recursiveFileLookup=True, **TIMESTAMP_OPTIONS, **options
        )

    def deliver(self, df: DataFrame, subdir: str) -> bool:
        """Write ``df`` to ``subdir``, or return False if that delivery is already complete."""
        delivery_dir = f"{self.path}/{subdir}"
        if files.exists(df.sparkSession, f"{delivery_dir}/_DELIVERED"):
            return False
        get_overwrite_writer(df, delivery_dir).save(
            delivery_dir, self.file_format, **TIMESTAMP_OPTIONS
        )
        files.write_bytes(df.sparkSession, f"{delivery_dir}/_DELIVERED", b"")
        return True


@dataclass(frozen=True)
class StreamingJob:
    """A job's stream writers and a callable that reads their current output."""

    spark: SparkSession
    writers: list[DataStreamWriter]
    result: Callable[[], DataFrame]

    def start(
        self, state_partitions: int | None = None, **trigger
    ) -> list[StreamingQuery]:
        """Start or resume the queries with a trigger such as ``processingTime="1 minute"``.

        ``state_partitions`` applies only on the first start; after that the checkpoint fixes it.
        """
        conf = self.spark.conf
        with _start_lock:
            settings = {
                key: conf.get(key, value) for key, value in STREAM_DEFAULTS.items()
            }
            if state_partitions:
                settings["spark.sql.shuffle.partitions"] = str(state_partitions)
            with configured(self.spark, settings):
                return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self, state_partitions: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        queries = self.start(state_partitions, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def replay(
        self, archive_df: DataFrame, arrival_col: str, source: FileStreamSource
    ) -> None:
        """Replay an archive into ``source`` by arrival period, restarting queries in between."""
        arrivals = Arrivals.of(archive_df, arrival_col)
        files.claim_folder(
            self.spark, f"{source.path}/_archive.json", list(arrivals), "archive"
        )
        state_partitions = min(
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
            _MIN_STATE_PARTITIONS + arrivals.n_rows // _ROWS_PER_STATE_PARTITION,
        )
        n_deliveries = _MIN_MICRO_BATCHES + arrivals.n_rows // _ROWS_PER_MICRO_BATCH
        for delivery_number, period_filter in enumerate(
            arrivals.periods(n_deliveries), 1
        ):
            is_new = source.deliver(
                archive_df.filter(period_filter), f"delivery-{delivery_number}"
            )
            # A resumed replay must not read the source until any partial delivery is rewritten.
            if is_new or delivery_number == n_deliveries:
                self.catch_up(state_partitions)


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    table: ManifestTable,
) -> DataStreamWriter:
    """Return an update-mode writer that calls ``write_batch`` with each micro-batch and its ID.

    After a failure, the last batch is retried with the same ID. Commits to ``table`` record these
    IDs, so the checkpoint is stored in the table's directory to keep the two in sync.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # State is committed only when the whole batch is evaluated, so force evaluation
            # even if the batch has already been written.
            batch_df.persist().write.format("noop").mode("append").save()
            write_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{table.path}/checkpoint")

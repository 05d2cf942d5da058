"""Helpers for creating and configuring a Spark session and running actions concurrently."""

import gc
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Text processing costs far more per byte than a plain scan, so keep small shuffles parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Keep the last value of a duplicate JSON key; the parser has no per-call option for this.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Spark's default INT96 timestamps have no statistics, so time filters could not skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session configured for this package's jobs.

    Any other session also works: reading an input table applies any missing ``SQL_DEFAULTS``.
    Sessions that disable ``allowDuplicateKeys`` reject JSON with duplicate keys.
    """
    builder = SparkSession.builder.appName("threadmood")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    if (
        is_local_mode(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session uses a local master."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> None:
    """Apply any ``SQL_DEFAULTS`` that are not already set on the session."""
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. A query keeps the values in effect when it starts."""
    previous_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger garbage collection to free the plans, task code and broadcasts of finished jobs.

    Spark only cleans these up after a garbage collection, which it requests just every 30 minutes.
    In between, running many jobs makes the heap grow.
    """
    # Collect Python garbage first: unreachable Python objects keep their JVM counterparts alive.
    gc.collect()
    spark._jvm.java.lang.System.gc()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in submission order.

    This lets one action's final tasks overlap with the start of another. The first exception, in
    submission order, is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

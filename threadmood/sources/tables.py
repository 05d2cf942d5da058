"""Input table schemas and readers, and writers for Parquet and JSON outputs."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, when

from threadmood.session import apply_defaults
from threadmood.sources import files

SCHEMAS = {
    "labelled_comments": "row_id bigint, clean_comment string, category int",
    "label_files": "file_id bigint, file_name string, received_at timestamp, csv_text string",
    "video_comments": (
        "comment_id string, video_id string, author_id string, published_at string, "
        "comment_text string, received_at timestamp"
    ),
    "comment_pages": (
        "page_id bigint, video_id string, page_token string, fetched_at timestamp, body string"
    ),
    "tab_visits": "visit_id bigint, opened_at timestamp, tab_url string",
    "api_requests": "request_id bigint, received_at timestamp, route string, body string",
    "sentiment_points": (
        "point_id bigint, video_id string, published_at string, sentiment int, "
        "received_at timestamp"
    ),
    "model_runs": (
        "run_id string, model_name string, ended_at timestamp, params_yaml string, "
        "model_path string"
    ),
    "holdout_pairs": "pair_id bigint, run_id string, actual int, predicted int",
    "stop_words": "word string",
    "noun_lemmas": "word_form string, lemma string",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    apply_defaults(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work, repartitioning it if it has too few partitions."""
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 < parallelism
        else df
    )


def get_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites ``path`` only if it holds a previous run's output.

    Outputs are identified by a hidden sibling marker file, created before the first write.
    Raises ``FileExistsError`` if ``path`` exists without a marker.
    """
    spark = rows.sparkSession
    parent_dir, basename = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{basename}.output")
    if files.exists(spark, marker_path):
        return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if files.exists(spark, path):
        raise FileExistsError(
            f"{path} is in the way, and is not the output of an earlier run"
        )
    files.write_bytes(spark, marker_path, b"")
    return rows.write


def save_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    get_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_with_quarantine(rows: DataFrame, path: str) -> DataFrame:
    """Write accepted and rejected rows in a single pass and read back the accepted rows.

    Rows with a non-null ``reason`` are quarantined in the ``status=rejected`` partition; the rest
    are written to ``status=accepted``.
    """
    status = when(col("reason").isNull(), "accepted").otherwise("rejected")
    get_overwrite_writer(rows.withColumn("status", status), path).partitionBy(
        "status"
    ).parquet(path)
    return read_accepted(rows.sparkSession, path, rows.drop("reason").schema.toDDL())


def read_accepted(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` for the rows accepted by :func:`save_with_quarantine`."""
    df = spark.read.schema(f"{schema}, status string").parquet(path)
    return df.filter(col("status") == "accepted").drop("status")


def save_json_lines(rows: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, including null fields."""
    get_overwrite_writer(rows, path).json(path, ignoreNullFields=False)

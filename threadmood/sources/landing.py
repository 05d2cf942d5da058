"""Whole-file I/O with one row per file, used to export images and ingest delivered CSV files."""

import posixpath
import threading
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, lit, url_encode, xxhash64

from threadmood.session import configured
from threadmood.sources import files
from threadmood.workspace import materialise, ship_package

# Soft limit: a batch ends with the file that takes it to or past this size.
MAX_BATCH_BYTES = 2**20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(MAX_BATCH_BYTES)}

_write_lock = threading.Lock()


def escape_path_segment(identifier: Column) -> Column:
    """URL-encode an ID from the data to prevent path traversal."""
    return url_encode(identifier.cast("string"))


def write_files(df: DataFrame, out_dir: str) -> DataFrame:
    """Write each row's binary ``content`` to its relative ``file_path``, from the executors.

    Spark's built-in writers cannot set file names or write raw bytes. Task retries are idempotent:
    they write the same bytes to the same paths. Returns the rows with ``n_bytes`` in place of
    ``content``, once all files are written. During the write, Arrow batches (including upstream
    ones) are limited by ``MAX_BATCH_BYTES``, so worker memory does not grow with task size.
    """
    spark = df.sparkSession
    ship_package(spark)
    files.make_folder(spark, out_dir)
    uri = quote(files.qualify_path(spark, out_dir), safe=":/@").replace(
        "s3a://", "s3://", 1
    )
    _check_access(uri)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["file_path"].to_pylist()]
            for parent_dir in set(map(posixpath.dirname, paths)):
                fs.create_dir(parent_dir)
            sizes = []
            for path, content in zip(paths, batch["content"]):
                with fs.open_output_stream(path, compression=None) as stream:
                    sizes.append(stream.write(content.as_buffer()))
            yield batch.drop_columns("content").append_column(
                "n_bytes", pa.array(sizes, "int64")
            )

    schema_df = df.drop("content").withColumn("n_bytes", lit(None).cast("bigint"))
    with _write_lock, configured(spark, _SMALL_BATCH_CONF):
        return materialise(
            df.mapInArrow(write_batches, schema_df.schema), "written-files"
        )


def _check_access(uri: str) -> None:
    """Check that PyArrow can access the directory, since it does not use Hadoop's credentials."""
    fs, root = FileSystem.from_uri(uri)
    if fs.get_file_info(root).type != FileType.Directory:
        raise PermissionError(
            f"PyArrow cannot reach {uri}; give it the credentials that Spark has"
        )


def read_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each file in a directory as ``file_path`` and ``text``. Spark skips empty files."""
    files_df = spark.read.schema("text string").text(input_dir, wholetext=True)
    return files_df.select(col("_metadata.file_name").alias("file_path"), "text")


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str | None:
    """Fingerprint all files under ``paths`` by path, size and modification time.

    Returns None if any path is missing. The fingerprint changes whenever a file is added, removed
    or rewritten. File contents are not read.
    """
    if not all(files.exists(spark, path) for path in paths):
        return None
    files_df = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    summary_df = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{}:{}".format(*summary_df.first())

"""I/O helpers for small files, such as settings and markers, on any Spark-supported file system."""

import json
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_latest_version(spark: SparkSession, base_dir: str, marker_file: str) -> int:
    """Return the highest ``n`` for which ``version=n`` contains ``marker_file``, or 0 if none."""
    fs, pattern = _get_filesystem_and_path(spark, f"{base_dir}/version=*/{marker_file}")
    dir_names = [
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    ]
    return max((int(name.partition("=")[2]) for name in dir_names), default=0)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read an entire file as bytes."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, raising ValueError if it was only partially written."""
    try:
        return json.loads(read_bytes(spark, path))
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise ValueError(f"{path} is incomplete") from error
        raise


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create or overwrite a JSON file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def claim_folder(
    spark: SparkSession, marker_path: str, owner: list, owner_type: str
) -> None:
    """Record a directory's owner in a marker file; raise ValueError if it has a different owner."""
    if not exists(spark, marker_path):
        write_json(spark, marker_path, owner)
    elif read_json(spark, marker_path) != owner:
        raise ValueError(f"the folder of {marker_path} belongs to another {owner_type}")


def read_arrow(spark: SparkSession, path: str) -> pa.Table:
    """Read one Parquet file of bounded size, such as a model artifact, into an Arrow table."""
    return pq.ParquetFile(pa.BufferReader(read_bytes(spark, path))).read()


def write_arrow(spark: SparkSession, path: str, table: pa.Table) -> None:
    """Create or overwrite a single Parquet file from an Arrow table."""
    buffer = pa.BufferOutputStream()
    pq.write_table(table, buffer)
    write_bytes(spark, path, buffer.getvalue().to_pybytes())

"""The directory shared by all executors for intermediate tables and default outputs."""

import io
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threadmood.session import is_local_mode
from threadmood.sources import files

_PACKAGE_FOLDER = Path(__file__).parent
_contexts_with_package = weakref.WeakSet()
_ship_package_lock = threading.Lock()


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; also makes it the context's checkpoint folder.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="threadmood-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/threadmood/{name}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame, name: str) -> DataFrame:
    """Materialise rows in shared storage to truncate lineage and survive executor loss."""
    path = new_shared_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_table(rows: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the files on exit. Use for large temporary tables."""
    spark = rows.sparkSession
    path = new_shared_path(spark, name)
    rows.write.parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers."""
    sc = spark.sparkContext
    with _ship_package_lock:
        # If the package is not a directory, spark-submit has already distributed it as an archive.
        if sc in _contexts_with_package or not _PACKAGE_FOLDER.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(_PACKAGE_FOLDER.rglob("*.py")):
                arcname = module_path.relative_to(_PACKAGE_FOLDER.parent).as_posix()
                archive.writestr(arcname, module_path.read_bytes())
        zip_path = files.qualify_path(spark, new_shared_path(spark, "package") + ".zip")
        files.write_bytes(spark, zip_path, zip_buffer.getvalue())
        sc.addPyFile(zip_path)
        _contexts_with_package.add(sc)

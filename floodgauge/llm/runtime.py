"""Cluster utilities for the operators: shipping code to executors and accessing shared storage."""

from __future__ import annotations

import ctypes
import io
import sys
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from floodgauge.session import materialise, settings, work_folder
from floodgauge.sources.files import HadoopFileSystem

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_MATERIALIZE_SETTINGS = {
    # Shuffle files are never read again once the result has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on all executors, including those added later.

    Does nothing if the package was loaded from an archive, as it was then shipped with the job.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{work_folder(spark, 'code')}.zip"
    HadoopFileSystem(spark, path).create(path, buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _shipped_app_ids.add(sc.applicationId)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files."""
    with settings(df.sparkSession, _MATERIALIZE_SETTINGS):
        return materialise(df, label)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the broadcast threshold, as tables are much larger in memory than on disk."""
    return settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"})


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and host so tasks resolve the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toString()


def release_memory() -> None:
    """Return memory freed by a task to the operating system.

    Spark reuses Python workers across tasks, and their allocators otherwise retain peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file in shared storage from within a task."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file in shared storage from within a task.

    Data is written to a hidden temporary file that is renamed on completion. A failed attempt
    leaves the temporary file behind, and a retry overwrites the entire target file.
    """
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{location}" if scheme == "s3a" else uri)

"""File system helpers that work on any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted in ascending order."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def exists(self, pattern: str) -> bool:
        """Return whether a path, or any match of a glob pattern, exists."""
        return bool(self._system.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file rather than a directory or a glob pattern."""
        return self._system.isFile(self._path(path))

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a small text file; fails if it exists."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Write a small file; fails if it exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory; fails if ``new_path`` exists."""
        target = self._path(new_path)
        if self._system.exists(target) or not self._system.rename(
            self._path(path), target
        ):
            raise OSError(f"cannot rename {path} to {new_path}")


def require_input_exists(spark: SparkSession, path: str) -> None:
    """Fail fast with a clear error if an input path is missing."""
    if not HadoopFileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"input does not exist: {path}")


def require_output_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with a clear error if an output path already exists."""
    if HadoopFileSystem(spark, path).exists(path):
        raise FileExistsError(f"output already exists: {path}")

"""Filesystem utilities built on the Hadoop API, so they work on any storage Spark can read."""

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_UNFINISHED_MARKER = "_temporary"
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_TASKS_PER_CORE = 4
_listing_lock = threading.RLock()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literal_path(location: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


@contextmanager
def listing_in_batches(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery parallelism for scans created in this context.

    Each task lists many directories instead of one. An explicit session setting takes precedence.
    """
    with _listing_lock:
        if spark.conf.get(_LISTING_TASKS_SETTING, None) is not None:
            yield
            return
        num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        spark.conf.set(_LISTING_TASKS_SETTING, str(num_tasks))
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_TASKS_SETTING)


def small_file_options(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return writer options for writing many small files to a directory.

    On the local filesystem, Hadoop writes a checksum file for each data file, doubling the cost of
    creating, listing and replacing it. These options disable checksums; other filesystems need none.
    """
    fs, _ = _get_filesystem_and_path(spark, folder)
    if fs.getUri().getScheme() != "file":
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{folder}/{_SUCCESS_MARKER}")


def get_completion_time(spark: SparkSession, folder: str) -> int | None:
    """Return the ``_SUCCESS`` marker's modification time in epoch milliseconds, or None if absent."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or [] if it does not exist."""
    fs, visible_glob = _get_filesystem_and_path(spark, f"{literal_path(folder)}/[^_.]*")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(visible_glob) or []
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a directory."""
    fs, path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def has_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains data from any writer and has no incomplete write."""
    fs, visible_glob = _get_filesystem_and_path(spark, f"{literal_path(folder)}/[^_.]*")
    return bool(fs.globStatus(visible_glob)) and not exists(
        spark, f"{folder}/{_UNFINISHED_MARKER}"
    )


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker, which Spark omits under some configurations."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{_SUCCESS_MARKER}")
    fs.createNewFile(marker_path)


def create(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory within the same filesystem. The target must not exist."""
    fs, path = _get_filesystem_and_path(spark, source)
    if exists(spark, target) or not fs.rename(
        path, _get_filesystem_and_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


class TemporaryFolder:
    """A randomly named temporary directory, deleted on application exit unless removed earlier.

    These are the only directories the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._store, self._path = _get_filesystem_and_path(spark, self.location)
        self._store.mkdirs(self._path)
        self._store.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._store.delete(self._path, True)
        self._store.cancelDeleteOnExit(self._path)

"""Path utilities for any file system that Spark supports. None of them delete files."""

from collections.abc import Iterator
from itertools import count
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On local or mounted disks Hadoop writes a hidden checksum next to each file, and fails to read the file after an edit.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def resolve_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.isFile(path)


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path of a location, without scheme or host."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toUri().getPath()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, with the scheme and host that Spark resolves the location to."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.makeQualified(path).toString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if none exists. Safe to call concurrently."""
    filesystem, path = resolve_path(spark, location)
    try:
        filesystem.createNewFile(path)
    except Py4JJavaError:
        if not filesystem.exists(path):
            raise


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, path = resolve_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def glob_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the paths matching a glob pattern, in descending name order."""
    filesystem, path = resolve_path(spark, pattern)
    for status in reversed(filesystem.globStatus(path) or []):
        yield status.getPath().toString()


def next_numbered_path(spark: SparkSession, prefix: str, after: int = 0) -> str:
    """Return the first unused path made of ``prefix`` and a number above ``after``, zero-padded to sort by name."""
    candidates = (f"{prefix}{number:09d}" for number in count(after + 1))
    return next(path for path in candidates if not exists(spark, path))

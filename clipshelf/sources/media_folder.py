"""Read file metadata from a media folder as an alternative to the ``media_files`` table.

The folder is a path mounted on all executors, or an S3, GCS or HDFS URI. Only executors access it, and they read only
metadata. Spark's built-in file sources would list it on the driver and skip empty and hidden files.
"""

import errno
import os
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from stat import S_ISREG

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, count_if, expr, lit

from clipshelf.operators.lineage import written
from clipshelf.settings import MediaLayout
from clipshelf.sources.task_files import resolve_path, is_local_path, open_folder

# Errors that mean the file does not exist, as opposed to being inaccessible.
_MISSING_FILE_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG, errno.ELOOP)

_ENTRIES_PER_BATCH = 10_000

# Paths stay binary while they are needed for file access, because file names may not be valid UTF-8.
_ENTRY_SCHEMA = "path binary, is_folder boolean, length bigint, modified_ns bigint"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.binary(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_ns": pa.int64(),
    }
)


def _get_file_sizes(filesystem: fs.FileSystem, paths: list[str]) -> list[int | None]:
    """Return each path's size, or None if it is not a file. On error, bisect the list to isolate invalid paths."""
    try:
        return [
            info.size if info.is_file else None
            for info in filesystem.get_file_info(paths)
        ]
    except (OSError, pa.ArrowInvalid) as error:
        if len(paths) > 1:
            return _get_file_sizes(
                filesystem, paths[: len(paths) // 2]
            ) + _get_file_sizes(filesystem, paths[len(paths) // 2 :])
        if "\0" in paths[0] or getattr(error, "errno", None) in _MISSING_FILE_ERRNOS:
            return [None]
        raise


def stat_files(
    requested_paths: DataFrame, folder: str, layout: MediaLayout = MediaLayout()
) -> DataFrame:
    """Return the ``path`` and ``length`` of each requested file that exists, mapping ``layout.root`` to ``folder``.

    Each file is looked up directly by name, regardless of name length, so the folder is never listed.
    """
    address, root = resolve_path(folder), layout.root

    def add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_folder(address)
        for batch in batches:
            sizes = _get_file_sizes(
                filesystem,
                [
                    f"{base_path}/{path.removeprefix(root)}"
                    for path in batch["path"].to_pylist()
                ],
            )
            yield batch.append_column("length", pa.array(sizes, pa.int64()))

    paths = requested_paths.select("path").filter("path is not null").distinct()
    return paths.mapInArrow(add_file_sizes, "path string, length bigint").filter(
        "length is not null"
    )


def _to_record_batches(entries: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), _ENTRY_ARROW_SCHEMA)


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    return (path for batch in batches for path in batch["path"].to_pylist())


def _list_mounted_entries(address: str, folders: Iterator[bytes]) -> Iterator[tuple]:
    """Lazily yield the entries of mounted folders, without sizes. Symlinks to folders are not followed."""
    for folder in folders:
        try:
            with os.scandir(os.fsencode(address) + folder) as entries:
                for entry in entries:
                    yield folder + b"/" + entry.name, entry.is_dir(
                        follow_symlinks=False
                    ), None, None
        except FileNotFoundError:
            continue


def _list_remote_entries(address: str, folders: Iterator[bytes]) -> Iterator[tuple]:
    """Yield the entries of remote folders, whose listings already include file sizes."""
    filesystem, base_path = open_folder(address)
    for folder in folders:
        for entry in filesystem.get_file_info(
            fs.FileSelector(base_path + folder.decode(), allow_not_found=True)
        ):
            yield folder + b"/" + entry.base_name.encode(), not entry.is_file, entry.size, entry.mtime_ns


def _stat_mounted_files(address: str, paths: Iterator[bytes]) -> Iterator[tuple]:
    """Yield an entry with size and modification time for each mounted regular file or symlink to one."""
    for path in paths:
        try:
            stat_result = os.stat(os.fsencode(address) + path)
        except OSError as error:
            if error.errno not in _MISSING_FILE_ERRNOS:
                raise
        else:
            if S_ISREG(stat_result.st_mode):
                yield path, False, stat_result.st_size, stat_result.st_mtime_ns


def list_folder(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """List files recursively with the ``media_files`` schema; ``path`` is ``prefix`` plus the relative path.

    The traversal is breadth-first, with each level's folders distributed across tasks. On a mounted disk, one task
    lists each folder and the much slower stat calls are repartitioned, which limits skew from very large folders.
    A missing folder is treated as empty, and entries deleted mid-traversal are skipped. An unreadable folder raises.
    """
    address = resolve_path(folder)
    num_tasks = spark.sparkContext.defaultParallelism
    list_entries = (
        _list_mounted_entries if is_local_path(address) else _list_remote_entries
    )

    folders = spark.sql("select x'' as path")
    levels = []
    num_pending = 1
    while num_pending:
        observation = Observation()
        entries = folders.repartition(min(num_pending, num_tasks), "path").mapInArrow(
            lambda batches: _to_record_batches(
                list_entries(address, _iter_paths(batches))
            ),
            _ENTRY_SCHEMA,
        )
        levels.append(
            written(
                entries.observe(observation, count_if("is_folder").alias("folders"))
            )
        )
        folders = levels[-1].filter("is_folder").select("path")
        num_pending = observation.get["folders"]

    files = reduce(DataFrame.union, levels).filter("not is_folder")
    if is_local_path(address):
        paths = files.select("path").repartition(num_tasks, "path")
        files = paths.mapInArrow(
            lambda batches: _to_record_batches(
                _stat_mounted_files(address, _iter_paths(batches))
            ),
            _ENTRY_SCHEMA,
        )
    return files.select(
        concat(lit(prefix), expr("make_valid_utf8(string(substr(path, 2)))")).alias(
            "path"
        ),
        "length",
        expr("timestamp_micros(modified_ns div 1000) as modified_at"),
    )

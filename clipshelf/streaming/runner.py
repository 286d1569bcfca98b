"""Helpers for reading logs as streams and running streaming queries that write to the store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil
from typing import Literal
from zlib import crc32

from pyspark.sql import DataFrame

from clipshelf.operators.lineage import recording_writes, release_checkpoints
from clipshelf.schemas import INPUT_SCHEMAS, LOG_KEYS, Table
from clipshelf.sources import files
from clipshelf.sources.inputs import input_path
from clipshelf.sources.store import StoredTable
from clipshelf.sources.workspace import Workspace

_ARCHIVE_BATCHES = 3


def _split_archive(data: Workspace, name: str, schema: str) -> tuple[str, int]:
    """Copy log rows added since the stream last started into several replay files in the store.

    Return the replay directory and the number of files per batch.
    """
    replay_dir = (
        f"{data.store}/replay/{name}-{crc32(''.join(schema.split()).encode()):08x}"
    )

    def count_files() -> int:
        return sum(1 for _ in files.glob_descending(data.spark, f"{replay_dir}/part-*"))

    reader = data.spark.read.schema(schema)
    existing_file_count = count_files()
    new_rows_df = reader.parquet(input_path(data.inputs, name))
    if existing_file_count:
        new_rows_df = new_rows_df.join(
            reader.parquet(replay_dir), list(LOG_KEYS[name]), "anti"
        )
    if (row_count := new_rows_df.count()) or not existing_file_count:
        new_rows_df.write.mode("append").option(
            "maxRecordsPerFile", ceil(row_count / _ARCHIVE_BATCHES)
        ).parquet(replay_dir)
    return replay_dir, max(
        ceil((count_files() - existing_file_count) / _ARCHIVE_BATCHES), 1
    )


def read_log_stream(data: Workspace, name: str, schema: str | None = None) -> DataFrame:
    """Read an input log as a stream, using its declared schema or a subset of it.

    A directory is monitored for new files. A single file is treated as an archive and checked on each stream start.
    Spark would read it as one batch, so it is split first to limit both batch size and the work lost on failure.
    """
    schema = schema or INPUT_SCHEMAS[name]
    path = input_path(data.inputs, name)
    files_per_batch = data.settings.streams.files_per_batch
    if files.is_file(data.spark, path):
        path, archive_files_per_batch = _split_archive(data, name, schema)
        files_per_batch = min(files_per_batch, archive_files_per_batch)
    return (
        data.spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@contextmanager
def account_target(data: Workspace, table: Table) -> Iterator[StoredTable]:
    """Yield an account-partitioned table as the sink for a stream run inside the ``with`` block.

    Writing a file per account per batch would create too many small files. When there are many small accounts, their
    partition writes are deferred until the stream ends and flushed along with any left by an interrupted run.
    A stream that runs indefinitely writes its partitions on every batch.
    """
    target = data.table(table)
    target.files_later = not data.settings.streams.interval
    if not target.files_later:
        data.retrying(target.file_changes)
    yield target
    data.retrying(target.file_changes)


def run_stream(
    data: Workspace,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame], None],
    output_mode: Literal["append", "update"] = "append",
    checkpoint: str | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch until the stream ends, checkpointing to ``checkpoint`` or the store.

    ``process_batch`` must be idempotent: Spark replays an unfinished batch after a restart, and the call is also
    retried on write conflicts. Any intermediate tables it writes are deleted after each batch.
    """

    def process_and_clean_up(batch_df: DataFrame, _: int) -> None:
        with recording_writes() as intermediate_tables:
            data.retrying(lambda: process_batch(batch_df))
        release_checkpoints(*intermediate_tables)

    interval = data.settings.streams.interval
    checkpoint = checkpoint or f"{data.store}/checkpoints/{name}"
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(process_and_clean_up).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

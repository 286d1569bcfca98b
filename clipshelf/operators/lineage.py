"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Maps each DataFrame returned by ``written`` to its Parquet directory.
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_CHECKPOINT_TRACKERS: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "recordings", default=()
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="clipshelf-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clipshelf-{uuid.uuid4().hex}"


def _remove_scratch_dir(spark: SparkSession, scratch_dir: str) -> None:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a path from ``new_scratch_dir`` and delete it on exit."""
    scratch_dir = new_scratch_dir(spark)
    try:
        yield scratch_dir
    finally:
        _remove_scratch_dir(spark, scratch_dir)


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Checkpoint a DataFrame like ``checkpoint_rows``, but via Parquet so that the optimizer sees its actual size.

    Iterative algorithms need this: a native checkpoint keeps its plan's size estimate, and each join multiplies it.
    If ``target_session`` is given, the result is read back in that session.
    """
    scratch_dir = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(scratch_dir)
    checkpoint_df = (
        (target_session or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(scratch_dir)
    )
    _CHECKPOINT_DIRS[checkpoint_df] = scratch_dir
    for tracker in _CHECKPOINT_TRACKERS.get():
        tracker.append(checkpoint_df)
    return checkpoint_df


@contextmanager
def recording_writes() -> Iterator[list[DataFrame]]:
    """Track the DataFrames that ``written`` creates within the block, to pass to ``release_checkpoints`` later."""
    tracker = []
    token = _CHECKPOINT_TRACKERS.set((*_CHECKPOINT_TRACKERS.get(), tracker))
    try:
        yield tracker
    finally:
        _CHECKPOINT_TRACKERS.reset(token)


def release_checkpoints(*dfs: DataFrame) -> None:
    """Delete the files backing results of ``written``, which must not be read again. Other DataFrames are ignored."""
    for rows in dfs:
        if scratch_dir := _CHECKPOINT_DIRS.pop(rows, None):
            _remove_scratch_dir(rows.sparkSession, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across several outputs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

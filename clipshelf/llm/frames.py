"""DataFrame and column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import written

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per session: the number of threads currently staging data, and the original cleanup setting to restore.
_SHUFFLE_CLEANUP_STATE: dict[SparkSession, tuple[int, str]] = {}
_SHUFFLE_CLEANUP_LOCK = Lock()


def digest128(value: Column | str) -> Column:
    """Return the first 128 bits of a string's SHA-256 as a compact shuffle key. Null is hashed as an empty string."""
    return unhex(substring(sha2(coalesce(value, lit("")), 256), 1, 32))


def lower_ascii(word: Column) -> Column:
    """Lowercase only the letters A to Z. Pure ASCII input uses ``lower``, which is much faster than ``translate``."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return transform(array(value), body)[0]


def bucketize(value: Column, bounds: Column, count: int) -> Column:
    """Return how many of the ``count`` ascending ``bounds`` are <= ``value``, using binary search. Null maps to 0."""
    steps = lit([1 << bit for bit in reversed(range(max(count, 1).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(bounds, rank + step - 1) <= value, rank + step
        ).otherwise(rank),
    )


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def pack_rows(
    rows: DataFrame, drop_cols: Sequence[str], **extra_cols: Column
) -> DataFrame:
    """Nest the input columns, except ``drop_cols``, in a ``row`` struct to avoid name clashes with ``extra_cols``."""
    packed_cols = map(quoted, rows.drop(*drop_cols).columns)
    return rows.select(
        struct(*packed_cols).alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def join_lookup(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of a lookup table with unique keys onto ``rows``. The join is null-safe."""
    value_cols = [name for name in table.columns if name not in keys]
    return lookup(
        pack_rows(rows, value_cols, **keys), table, list(keys), nulls_match=True
    ).select("row.*", *value_cols)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent threads, the last to exit restores the setting."""
    with _SHUFFLE_CLEANUP_LOCK:
        ref_count, original_setting = _SHUFFLE_CLEANUP_STATE.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _SHUFFLE_CLEANUP_STATE[spark] = ref_count + 1, original_setting
    try:
        yield
    finally:
        with _SHUFFLE_CLEANUP_LOCK:
            ref_count, original_setting = _SHUFFLE_CLEANUP_STATE.pop(spark)
            if ref_count > 1:
                _SHUFFLE_CLEANUP_STATE[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_setting)


def staged(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark delete its upstream shuffle files immediately.

    Otherwise the files remain until garbage collection and accumulate on disk over multiple passes of a corpus.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return written(rows)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, as Python tasks allocate many times the batch size."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(4 << 20))

"""Select the first, last or top N rows per key, reducing within each partition before the shuffle."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct, xxhash64

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.ordered import number_rows_by_order

# Up to this many rows per key, Spark applies a rank filter both before and after the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    selector: Callable[[Column, Column], Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    selected = selector(payload, struct(*order_by)).alias("_picked")
    grouped = rows.groupBy(*keys).agg(
        selected, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return grouped.select(*keys, "_picked.*", *aggregates)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``aggregates`` computed over all of the key's rows.

    Null keys are treated as equal. The input does not need to be deduplicated.
    """
    return _select_one_per_key(rows, keys, order_by, min_by, aggregates)


def deduplicate_sparse(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Like ``first_per_key``, but optimized for materialized input with few duplicate keys.

    Duplicates are found by counting key hashes, so only those rows are sorted by key and compared.
    """
    hashed = rows.withColumn("_digest", xxhash64(*keys))
    duplicate_hashes = written(
        hashed.groupBy("_digest").count().filter("count > 1").select("_digest")
    )
    duplicates, unique = (
        lookup(hashed, duplicate_hashes, ["_digest"], how).drop("_digest")
        for how in ("semi", "anti")
    )
    return first_per_key(duplicates, keys, order_by).unionByName(unique)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    /,
    **aggregates: Column,
) -> DataFrame:
    """Return the last row per key by ``order_by``. Otherwise the same as ``first_per_key``."""
    return _select_one_per_key(rows, keys, order_by, max_by, aggregates)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    If ``n`` is too large to filter before the shuffle, rows are numbered in blocks to avoid sorting a key in one task.
    """
    if n <= _WINDOW_GROUP_LIMIT_THRESHOLD:
        ranked = rows.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = number_rows_by_order(
            rows.withColumn("_key", struct(*keys)), ["_key"], order_by, rank_col
        ).drop("_key")
    return ranked.filter(f"{rank_col} <= {n}").withColumn(
        rank_col, col(rank_col).cast("int")
    )

"""Pruning filters derived from a batch, to avoid scanning or comparing most of a large table.

They are purely an optimization: each retains at least the rows that a join with the batch would match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, xxhash64

from clipshelf.operators.lineage import written

_HASH_BUCKETS = 1 << 17

# Limits on the number and total size of literals inlined into a query plan.
_MOST_PROBES = 10_000
_MAX_PROBE_BYTES = 2 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def build_partition_filter(batch: DataFrame, column: str) -> Column:
    """Build a partition pruning predicate from the batch's values in ``column``.

    Values are hashed into a fixed number of buckets, which bounds the IN list but allows false positives.
    """
    bucket_expr = f"pmod(hash({column}), {_HASH_BUCKETS})"
    buckets = [
        str(value) for (value,) in batch.selectExpr(bucket_expr).distinct().collect()
    ]
    return expr(f"{bucket_expr} in ({', '.join(buckets) or -1})")


def build_range_filter(batch: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a predicate for the batch's min/max range, widened by ``margin``, to skip Parquet row groups."""
    return col(column).between(
        *batch.agg(F.min(column) - margin, F.max(column) + margin).first()
    )


def prefilter_by_key_hash(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key hash appears in the batch. Key types must match on both sides.

    Hashes can be broadcast for much larger batches than string keys, and sort faster when too large to broadcast.
    """
    key_hash = xxhash64(*keys)
    return rows.join(
        written(batch.select(key_hash.alias("_digest"))),
        key_hash == col("_digest"),
        "semi",
    )


def build_equality_filters(batch: DataFrame, column: str) -> list[Column]:
    """Build disjoint predicates on the batch's strings for Bloom filter pruning, or none if they exceed the limits.

    Null gets a separate predicate, because combining it with the other values would prevent row group skipping.
    """
    hex_values = batch.select(F.hex(column).alias("digits")).distinct()
    count, size_bytes = hex_values.selectExpr(
        "count(*)", "zeroifnull(sum(length(digits))) div 2"
    ).first()
    if count > _MOST_PROBES or size_bytes > _MAX_PROBE_BYTES:
        return []
    literals = [
        f"string(x'{digits}')"
        for (digits,) in hex_values.collect()
        if digits is not None
    ]
    in_filter = expr(f"{column} in ({', '.join(literals) or 'null'})")
    return [in_filter, isnull(column)] if len(literals) < count else [in_filter]

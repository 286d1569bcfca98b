"""Detect hot join keys and salt only those, regardless of adaptive query execution (AQE) settings.

Spark's built-in skew handling requires AQE and measures compressed bytes, so it misses hot keys whose rows
compress well. This module uses row counts instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from clipshelf.operators.pruning import estimate_size_bytes

JoinType = Literal["left", "inner", "semi", "anti"]

_BUCKETS_PER_TASK = 64

# Each split of a hot key targets a quarter of an average task's rows, since several may hash to the same task.
_SPLITS_PER_TASK = 4
_MIN_SPLIT_ROWS = 16


@dataclass(frozen=True)
class HotKeys:
    """Split counts for hot keys: ``buckets`` is the hash bucket count, ``pieces`` the splits per hot bucket."""

    buckets: int
    pieces: Mapping[int, int]

    def pieces_of(self, keys: Sequence[Column | str]) -> Column:
        """Return the number of splits for each row's key, which is 1 unless the key is hot."""
        splits_map = expr(
            f"map({', '.join(f'{bucket}L, {count}' for bucket, count in self.pieces.items())})"
        )
        return coalesce(
            try_element_at(splits_map, _hash_bucket(keys, self.buckets)), lit(1)
        )


def _hash_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets))


def find_hot_keys(
    df: DataFrame, keys: Sequence[Column | str], weight: str | None = None
) -> HotKeys:
    """Find keys that exceed a quarter of an average task's rows, optionally weighted by the ``weight`` column.

    Rows are counted in a fixed number of hash buckets, so each task's output is bounded regardless of key
    cardinality, and at most four buckets per shuffle partition can be hot. There are no false negatives; the
    few cold keys that share a hot key's bucket are simply salted along with it.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = num_tasks * _BUCKETS_PER_TASK
    max_splits = num_tasks * _SPLITS_PER_TASK
    counts = df.select(
        _hash_bucket(keys, num_buckets).alias("bucket"),
        (col(weight) if weight else lit(1)).alias("rows"),
    )
    top_buckets = dict(
        counts.rollup("bucket")
        .agg(F.sum("rows").alias("rows"))
        .orderBy(desc("rows"))
        .take(max_splits + 1)
    )
    split_size = max(top_buckets.pop(None, 0) / max_splits, _MIN_SPLIT_ROWS)
    return HotKeys(
        num_buckets,
        {
            bucket: ceil(count / split_size)
            for bucket, count in top_buckets.items()
            if count > split_size
        },
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def _cast_join_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to common types so that equal keys hash identically on both sides."""
    return [
        col(field.name).cast(field.dataType)
        for field in df.select(*keys).union(lookup_df.select(*keys)).schema
    ]


def unsalted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    nulls_match: bool,
) -> DataFrame:
    """Join to a lookup table with unique keys, without salting, in a form that lets AQE split skewed partitions.

    AQE only splits when both sides come directly from a shuffle, which a table just aggregated by the join keys does not.
    A null-safe comparison needs a different partitioning than any aggregate, so the optimization still applies.
    """
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " and ".join(f"`{key}` is not null" for key in keys)
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: JoinType = "left",
    *,
    nulls_match: bool = False,
    census: DataFrame | None = None,
    weight: str | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Like ``unsalted_lookup``, but salt each hot key and replicate its lookup row for every salt value.

    The salt is a hash of ``salt_cols``, which should vary within a key, so task retries are deterministic.
    Hot key detection scans the keys of ``df``, or of a cheaper ``census`` with similar key frequencies, measured by
    row count or ``weight``. A lookup table within the broadcast threshold is broadcast instead.
    Spark greatly overestimates join output, so for such a table pass its source as ``sized_like`` to estimate its size.
    """
    if _is_broadcastable(lookup_df if sized_like is None else sized_like):
        return unsalted_lookup(df, broadcast(lookup_df), keys, how, nulls_match)
    cast_keys = _cast_join_keys(df, lookup_df, keys)
    hot_keys = find_hot_keys(df if census is None else census, cast_keys, weight)
    if not hot_keys.pieces:
        return unsalted_lookup(df, lookup_df, keys, how, nulls_match)
    num_splits = hot_keys.pieces_of(cast_keys)
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_cols), num_splits).cast("int"))
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_splits - 1))
    )
    if not nulls_match:
        replicated = replicated.filter(
            " and ".join(f"`{key}` is not null" for key in keys)
        )
    return unsalted_lookup(
        salted, replicated, [*keys, "_salt"], how, nulls_match=True
    ).drop("_salt")

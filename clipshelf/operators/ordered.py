"""Row numbers, running totals and as-of joins that scale to groups of any size.

A standard window sorts each group in a single task. These operators split a group into consecutive
blocks, run a window within each block, and combine the result with the totals of the preceding blocks.
When ordering by an id, its high bits identify the block. Other orderings use range partitioning.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from clipshelf.operators.lineage import written

# Two block levels limit each window to 2**24 rows, regardless of how the unique 64-bit ids are distributed.
_ID_BLOCK_BITS = (40, 16)


class _Aggregator(NamedTuple):
    """An associative aggregate, defined both over rows and over a pair of nullable values."""

    of_rows: Callable[[str], Column]
    of_pair: Callable[[str, str], Column]


_SUM = _Aggregator(F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right))
_MAX = _Aggregator(F.max, greatest)


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    agg: _Aggregator,
) -> DataFrame:
    """Add ``<value>_before``, aggregated over the key's preceding rows. List ``block_cols`` coarsest first."""
    # Spark would infer this filter on only one side of the join, and then compute the input once per side.
    df = df.filter(
        " and ".join(f"{name} is not null" for name in (*keys, *block_cols)) or "true"
    )
    window = (
        Window.partitionBy(*keys, *block_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_block = df.withColumns(
        {f"{name}_before": agg.of_rows(name).over(window) for name in value_cols}
    )
    if not block_cols:
        return within_block
    block_totals = df.groupBy(*keys, *block_cols).agg(
        *(agg.of_rows(name).alias(name) for name in value_cols)
    )
    block_prefixes = (
        _aggregate_preceding(
            block_totals, keys, block_cols[:-1], block_cols[-1:], value_cols, agg
        )
        .filter(" or ".join(f"{name}_before is not null" for name in value_cols))
        .selectExpr(
            *keys,
            *block_cols,
            *(f"{name}_before as {name}_carried" for name in value_cols),
        )
    )
    return (
        within_block.join(block_prefixes, [*keys, *block_cols], "left")
        .withColumns(
            {
                f"{name}_before": agg.of_pair(f"{name}_carried", f"{name}_before")
                for name in value_cols
            }
        )
        .drop(*(f"{name}_carried" for name in value_cols))
    )


def _assign_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``_block``, each row's range partition id. A key has at most one block per partition.

    Spark samples the data to pick balanced ranges. The result is materialized so later steps see the same ranges.
    """
    return written(
        df.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())
    )


def running_totals_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Add ``<value>_before``, the sum over the key's rows with a lower id (0 for the first row).

    ``id_col`` must be a bigint that is unique within each key. Rows with a null id or key are dropped.
    """
    blocks = {f"_block_{bits}": shiftright(id_col, bits) for bits in _ID_BLOCK_BITS}
    return _aggregate_preceding(
        df.withColumns(blocks), keys, list(blocks), [id_col], value_cols, _SUM
    ).drop(*blocks)


def number_rows_by_id(
    df: DataFrame, keys: Sequence[str], id_col: str, output_col: str
) -> DataFrame:
    """Number each key's rows consecutively from 1 in id order. See ``running_totals_by_id`` for constraints."""
    counted = running_totals_by_id(
        df.withColumn(output_col, lit(1)), keys, id_col, [output_col]
    )
    return counted.withColumn(output_col, expr(f"{output_col}_before + 1")).drop(
        f"{output_col}_before"
    )


def running_totals_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Like ``running_totals_by_id``, but for any total ordering, at the cost of an extra shuffle and a write."""
    with_blocks = _assign_range_blocks(df, [*keys, *order_by])
    return _aggregate_preceding(
        with_blocks, keys, ["_block"], order_by, value_cols, _SUM
    ).drop("_block")


def number_rows_by_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Like ``number_rows_by_id``, but for any total ordering. With no keys, rows are numbered globally."""
    counted = running_totals_by_order(
        df.withColumn(output_col, lit(1)), keys, order_by, [output_col]
    )
    return counted.withColumn(output_col, expr(f"{output_col}_before + 1")).drop(
        f"{output_col}_before"
    )


def with_increasing_id(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, above: int = 0
) -> DataFrame:
    """Add unique, non-consecutive ids greater than ``above`` that increase with the given total ordering.

    The ids can differ between actions, so materialize the result before reusing it.
    """
    return df.orderBy(*order_by).withColumn(
        output_col, monotonically_increasing_id() + (above + 1)
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
) -> DataFrame:
    """Join each probe row to its key's latest fact at or before its timestamp, as the struct ``fact``.

    Both sides must have ``keys`` and ``time_col``; rows with a null in any of them are dropped. Among facts
    with the same timestamp, the highest ``tiebreaker`` is used. Each probe row matches at most one fact.
    """
    value_cols = [
        name for name in facts.columns if name not in (*keys, time_col, tiebreaker)
    ]
    deduped = facts.groupBy(*keys, time_col).agg(
        *(max_by(name, tiebreaker).alias(name) for name in (tiebreaker, *value_cols))
    )
    fact_structs = deduped.select(
        *keys, time_col, struct(time_col, tiebreaker, *value_cols).alias("_fact")
    )
    is_probe = isnull("_fact")
    timeline = probes.unionByName(fact_structs, allowMissingColumns=True)
    timeline = _assign_range_blocks(
        timeline, [*keys, time_col, is_probe, xxhash64(*probes.columns)]
    )
    matched = _aggregate_preceding(
        timeline, keys, ["_block"], [time_col, is_probe], ["_fact"], _MAX
    )
    return (
        matched.filter(is_probe)
        .drop("_fact", "_block")
        .withColumnRenamed("_fact_before", "fact")
    )


def build_versions(
    df: DataFrame, key: str, time_col: str, tiebreaker: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into SCD Type 2 versions.

    Rows are ordered by ``time_col``, then ``tiebreaker``. Returns the key, ``version`` (from 1), the tracked
    columns, ``valid_from``, ``valid_to`` (null for the current version) and the row count ``rows``.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(time_col, tiebreaker)
    segments = written(
        _assign_range_blocks(
            df.select(key, time_col, tiebreaker, struct(*tracked_cols).alias("state")),
            [key, time_col, tiebreaker],
        )
        .withColumn("differs", col("state") != lag("state").over(block_window))
        .withColumn("changes", count_if("differs").over(block_window))
        .groupBy(key, "_block", "changes", "state")
        .agg(F.min(time_col).alias("since"), count("*").alias("rows"))
    )

    key_window = Window.partitionBy(key).orderBy("_block")
    continues_version = col("opening").eqNullSafe(lag("closing").over(key_window))
    first_versions = (
        segments.groupBy(key, "_block")
        .agg(
            min_by("state", "changes").alias("opening"),
            max_by("state", "changes").alias("closing"),
            F.max("changes").alias("changes"),
        )
        .withColumn("started", col("changes") + (~continues_version).cast("int"))
        .select(
            key,
            "_block",
            (F.sum("started").over(key_window) - col("changes")).alias("first_version"),
        )
    )

    # A segment's start is a candidate for its version's valid_from and the previous valid_to; the earliest is used.
    boundaries = segments.join(first_versions, [key, "_block"]).selectExpr(
        key,
        """stack(2,
            first_version + changes, state, since, null, rows,
            first_version + changes - 1, null, null, since, null
        ) as (version, state, valid_from, valid_to, rows)""",
    )
    return (
        boundaries.filter("version > 0")
        .groupBy(key, "version")
        .agg(
            *(F.max(f"state.{name}").alias(name) for name in tracked_cols),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.sum("rows").alias("rows"),
        )
    )

"""Shard a corpus along a Hilbert curve over its metadata columns, using only built-in Spark functions.

Rows that are close on the curve are close in every dimension. Each shard and each of its files therefore covers
a small bounding box, so a filter on any dimension can skip most files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    floor,
    getbit,
    greatest,
    grouping_id,
    lit,
    shiftleft,
    struct,
    when,
)

from clipshelf.llm.frames import pack_rows, bucketize, staged
from clipshelf.operators.ordered import running_totals_by_order

_OUTPUT_COLUMNS = ["curve_index", "shard", "slot"]


def _quantise_axes(
    df: DataFrame, axes: Sequence[str], bits: int, row_count: int
) -> DataFrame:
    """Replace each axis value with its exact quantile cell. Only the cells' lower bounds are collected."""
    counts_df = df.groupingSets([[axis] for axis in axes], *axes).agg(
        grouping_id().alias("axis"), count("*").alias("rows")
    )
    cells = (
        running_totals_by_order(counts_df, ["axis"], axes, ["rows"])
        .groupBy(
            "axis",
            floor(
                (col("rows_before") + col("rows") / 2) / row_count * (1 << bits)
            ).alias("cell"),
        )
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .collect()
    )
    cells.sort(key=lambda cell: cell["cell"])

    def quantise_axis(axis: str) -> Column:
        axis_cells = [cell for cell in cells if cell[axis] is not None]
        bounds = lit([cell[axis] for cell in axis_cells]).cast(
            f"array<{df.schema[axis].dataType.simpleString()}>"
        )
        return lit([0, *(cell["cell"] for cell in axis_cells)])[
            bucketize(col(axis), bounds, len(axis_cells))
        ].cast("long")

    return df.withColumns({axis: quantise_axis(axis) for axis in axes})


def with_curve_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the ``bits``-bit bigint coordinates in ``axes`` with ``curve_index``, their Hilbert curve position.

    Follows Skilling, "Programming the Hilbert curve" (2004): undo each level's reflections and exchanges,
    interleave the bits, and decode the Gray code.
    """
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = getbit(axis, lit(level)) == 1
            swap_mask = when(should_reflect, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_mask)
            )
            updates = {axis: col(axis).bitwiseXOR(swap_mask)}
            df = df.withColumns(
                updates
                | {
                    axes[0]: first_axis.bitwiseXOR(
                        when(should_reflect, low_mask).otherwise(swap_mask)
                    )
                }
            )

    interleaved = (
        shiftleft(getbit(axis, lit(level)).cast("long"), level * len(axes) + bit_offset)
        for level in range(bits)
        for bit_offset, axis in enumerate(reversed(axes))
    )
    df = df.withColumn("curve_index", sum(interleaved)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {shift})")
        )
    return df


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    *,
    weight: Column | None = None,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add each row's ``curve_index``, zero-based ``shard``, and zero-based ``slot`` within the shard.

    ``dimensions`` are columns of any atomic type, each quantised into ``2 ** bits`` equi-depth cells with nulls
    first. Shards are contiguous ranges of the curve whose row counts differ by at most one. Given an integer
    ``weight``, such as a size in bytes, shards are balanced by weight instead, to within one row's weight of the
    mean. Weights that are null or below 1 count as 1. Rows within a cell are ordered by ``tie_breakers``, so even
    heavily skewed cells are split evenly. Duplicate rows get consecutive positions.

    All input columns are shuffled, so select only the ones you need.
    """
    if num_shards < 1 or not 1 <= bits <= 16 or not 1 <= bits * len(dimensions) <= 63:
        raise ValueError(
            "needs at least one shard, 1 to 16 bits per dimension, and 1 to 63 bits in all"
        )
    axes = {f"axis_{i}": col(name) for i, name in enumerate(dimensions)}
    load = lit(1) if weight is None else greatest(weight, lit(1))
    df = staged(
        pack_rows(
            df,
            _OUTPUT_COLUMNS,
            tie=struct(*tie_breakers),
            load=load.cast("long"),
            count=lit(1),
            **axes,
        )
    )
    row_count, load = df.agg(F.sum("count"), F.sum("load")).first()

    indexed_df = with_curve_index(
        _quantise_axes(df, list(axes), bits, row_count or 1), list(axes), bits
    )
    sharded_df = running_totals_by_order(
        indexed_df, [], ["curve_index", "tie"], ["count", "load"]
    ).withColumn(
        "shard",
        expr(
            f"int(cast(load_before + load div 2 as decimal(20)) * {num_shards} div {load or 1})"
        ),
    )
    shard_offsets_df = sharded_df.groupBy("shard").agg(
        F.min("count_before").alias("first_row")
    )
    return sharded_df.join(broadcast(shard_offsets_df), "shard").selectExpr(
        "row.*", "curve_index", "shard", "count_before - first_row as slot"
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard and sorted in curve order.

    Returns a manifest with one row per file: ``shard``, ``file``, ``rows``, and the structs ``lowest`` and
    ``highest`` with each dimension's min and max. Parquet readers use the same statistics for automatic pruning.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        output_dir
    )
    return written_df.groupBy(
        "shard", written_df.metadataColumn("_metadata")["file_path"].alias("file")
    ).agg(
        count("*").alias("rows"),
        struct(*(F.min(name).alias(name) for name in dimensions)).alias("lowest"),
        struct(*(F.max(name).alias(name) for name in dimensions)).alias("highest"),
    )

"""Expand rows by a repeat count."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, adding a zero-based bigint index as ``index_col``.

    Counts can be very large, so they are split into chunks and repartitioned across the cluster before being exploded.
    """
    chunk_starts = expr(f"explode(sequence(0L, {count_col} - 1L, {chunk}L))")
    indices = expr(
        f"explode(sequence(_start, least(_start + {chunk}, {count_col}) - 1))"
    )
    return (
        df.filter(f"{count_col} > 0")
        .withColumn("_start", chunk_starts)
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn(index_col, indices)
        .drop("_start")
    )

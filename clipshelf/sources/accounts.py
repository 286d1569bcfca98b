"""Helpers for partitioning a table into one folder per account."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    lower,
    regexp_replace,
    sha2,
    when,
)

from clipshelf.operators.pruning import build_partition_filter


def with_folder(df: DataFrame) -> DataFrame:
    """Add the ``folder`` partition column: a short, file-system-safe name that is unique to each account.

    Simple lowercase account names are used as is. Any other name becomes a slug followed by a hash.
    """
    slug = left(regexp_replace(lower("account"), "[^a-z0-9]+", "-"), lit(24))
    hashed_name = concat(slug, lit("~"), left(sha2("account", 256), lit(32)))
    is_safe_name = col("account").rlike(r"^[a-z0-9][a-z0-9_-]{0,63}\z")
    return df.withColumn(
        "folder", when(is_safe_name, col("account")).otherwise(hashed_name)
    )


def build_folder_filter(batch: DataFrame) -> Column:
    """Build a partition filter on ``folder`` that matches a batch's accounts, and possibly a few others."""
    return build_partition_filter(with_folder(batch.select("account")), "folder")


def collect_folder_names(batch: DataFrame, max_folders: int) -> list[str] | None:
    """Return the partition folder names of a batch's accounts, or None if there are more than ``max_folders``."""
    rows = (
        with_folder(batch.select("account").distinct())
        .select("folder")
        .take(max_folders + 1)
    )
    return (
        [f"folder={name or '__HIVE_DEFAULT_PARTITION__'}" for (name,) in rows]
        if len(rows) <= max_folders
        else None
    )


def partition_by_account(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Prepare rows for a write partitioned by ``folder``, sorted by ``order_by`` across each account's files.

    Range partitioning keeps a small account together and spreads a large one over many tasks.
    """
    df_with_folder = with_folder(df)
    sort_columns = ["folder", *order_by]
    repartitioned = (
        df_with_folder.repartitionByRange(num_partitions, *sort_columns)
        if num_partitions
        else df_with_folder.repartitionByRange(*sort_columns)
    )
    return repartitioned.sortWithinPartitions(*sort_columns)

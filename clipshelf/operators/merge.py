"""Merge rows into a table by inserting new keys or updating existing ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct

from clipshelf.operators.joins import lookup
from clipshelf.operators.picks import first_per_key


def merge_keep_first(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Merge and deduplicate by key, keeping the existing row with the lowest id, or else the first by ``order_by``.

    Columns missing from one side are filled with nulls, and null keys compare equal. Adds ``is_new``, the per-key
    counts ``stored_rows`` and ``arriving_rows``, and the key's highest existing id as ``last_row_id``.
    """
    combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
        incoming_df.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    return first_per_key(
        combined_df,
        keys,
        ["is_new", row_id_col, *order_by],
        stored_rows=expr("count_if(not is_new)"),
        arriving_rows=count_if("is_new"),
        last_row_id=F.max(row_id_col),
    )


def count_merge_rows(merged_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the existing, incoming, combined and deduplicated rows of a merge."""
    return merged_df.groupBy(*group_cols).agg(
        expr("sum(stored_rows) as existing_rows"),
        expr("sum(arriving_rows) as new_rows"),
        expr("sum(stored_rows + arriving_rows) as merged_rows"),
        expr("count(*) as distinct_rows"),
    )


def flag_duplicates(
    existing_df: DataFrame, merged_df: DataFrame, keys: Sequence[str], row_id_col: str
) -> DataFrame:
    """Flag the existing rows that a merge dropped as ``is_repeat``. Only the few duplicated keys need a lookup."""
    duplicate_keys = merged_df.filter("stored_rows > 1").selectExpr(
        *keys, f"{row_id_col} as _kept_id"
    )
    joined_df = lookup(existing_df, duplicate_keys, keys, nulls_match=True)
    return joined_df.withColumn(
        "is_repeat", expr(f"({row_id_col} != _kept_id) is true")
    ).drop("_kept_id")


def get_updated_rows(
    df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply updates by key and return only the rows whose values changed."""
    update_cols = [name for name in updates_df.columns if name not in keys]
    matched_df = lookup(
        df,
        updates_df.select(*keys, struct(*update_cols).alias("_update")),
        keys,
        "inner",
    )
    changed_df = matched_df.filter(struct(*update_cols) != col("_update"))
    return changed_df.drop(*update_cols).select("*", "_update.*").drop("_update")

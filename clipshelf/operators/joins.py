"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    IntegralType,
    StringType,
    StructType,
    TimestampType,
)

from clipshelf.operators.skew import JoinType, unsalted_lookup, salted_lookup

_SKEW_JOIN_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)

# Salts must be deterministic across task retries, which is not guaranteed for float sums or collected lists.
_DETERMINISTIC_TYPES = (IntegralType, StringType, BinaryType, DateType, TimestampType)


def _is_skew_join_enabled(spark: SparkSession) -> bool:
    return all(
        spark.conf.get(setting).lower() == "true" for setting in _SKEW_JOIN_SETTINGS
    )


def _is_deterministic_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_deterministic_type(field.dataType) for field in data_type)
    return isinstance(data_type, _DETERMINISTIC_TYPES)


def _get_salt_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the quoted names of the non-key columns that are safe to derive a salt from."""
    names = (
        field.name for field in df.schema if _is_deterministic_type(field.dataType)
    )
    return ["`" + name.replace("`", "``") + "`" for name in names if name not in keys]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per join key.

    Spark broadcasts the lookup table if it is small, and otherwise AQE splits the skewed partitions of ``df`` at run
    time. If AQE skew joins are disabled, hot keys are counted eagerly and salted using the other integer, string,
    binary, date and timestamp columns. Only rows that are identical in all of those cannot be spread out.
    """
    if not (_is_skew_join_enabled(df.sparkSession) or df.isStreaming) and (
        salt_cols := _get_salt_columns(df, keys)
    ):
        return salted_lookup(
            df, lookup_df, keys, salt_cols, how, nulls_match=nulls_match
        )
    return unsalted_lookup(df, lookup_df, keys, how, nulls_match)


def flag_matches(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``other_df``. Null keys never match."""
    distinct_keys = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup(df, distinct_keys, keys).fillna({flag_col: False})

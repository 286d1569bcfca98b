"""Projections that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown copies a projected expression into every filter condition that references it.
    Spark cannot do this with generator output, so the columns are wrapped in a single-row generator.
    Predicates on other columns are still pushed down to the scan.
    """
    fields = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(fields)))

"""Detect schema drift in marketplace responses. A declared schema reads a renamed or retyped field as null."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_extract, when
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

from clipshelf.functions.dates import utc_day
from clipshelf.functions.responses import is_valid_json
from clipshelf.operators.joins import lookup
from clipshelf.operators.json_shapes import count_shapes
from clipshelf.operators.lineage import written
from clipshelf.schemas import OFFER_SCHEMA, PAGE_KEY

_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    StringType: "string",
    BooleanType: "boolean",
}


def count_daily_shapes(offer_pages: DataFrame) -> DataFrame:
    """Count values and pages per UTC day, JSON path and type, with daily page totals and first and last seen days.

    Deduplicating pages first would shuffle the bodies, so each page's counts are divided by its number of copies.
    """
    dated_pages = offer_pages.withColumn("day", utc_day("fetched_at"))
    page_day_key = [*PAGE_KEY, "day"]
    copy_counts = dated_pages.groupBy(*page_day_key).agg(count("*").alias("copies"))
    shapes = count_shapes(
        dated_pages, page_day_key, when(is_valid_json("body"), col("body"))
    )
    daily_counts = (
        lookup(shapes, copy_counts, page_day_key, nulls_match=True)
        .groupBy("day", "path", "json_type")
        .agg(
            expr("sum(occurrences div copies) as occurrences"),
            count("*").alias("pages"),
        )
    )
    shape_window = Window.partitionBy("path", "json_type")
    return lookup(
        daily_counts,
        copy_counts.groupBy("day").agg(count("*").alias("day_pages")),
        ["day"],
    ).withColumns(
        {
            "first_day": F.min("day").over(shape_window),
            "last_day": F.max("day").over(shape_window),
        }
    )


def _iter_declared_paths(
    data_type: DataType, path: str = "$"
) -> Iterator[tuple[str, str]]:
    """Yield the JSON path and JSON type of a Spark type and each of its nested fields and elements."""
    yield path, _JSON_TYPES.get(type(data_type), "number")
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_declared_paths(field.dataType, f"{path}.{field.name}")
    elif isinstance(data_type, ArrayType):
        yield from _iter_declared_paths(data_type.elementType, f"{path}[]")


def find_schema_mismatches(shapes: DataFrame) -> DataFrame:
    """Find the paths in the output of ``count_daily_shapes`` that do not match the declared offer schema.

    ``finding`` is ``undeclared`` for paths missing from the schema, ``retyped`` for values whose type differs from
    ``declared_type``, and ``vanished`` for a declared field with no value of its type after ``last_day`` although its
    parent object still appears. Nulls, empty arrays and invalid bodies are not mismatches on their own.
    """
    response_schema = StructType.fromDDL(
        f"data struct<list array<struct<{OFFER_SCHEMA}>>>"
    )
    values_sql = ", ".join(
        f"('{path}', '{json_type}')"
        for path, json_type in _iter_declared_paths(response_schema)
    )
    declared = shapes.sparkSession.sql(
        f"values {values_sql} as declared (path, declared_type)"
    )
    observed = (
        shapes.filter("json_type not in ('null', 'invalid')")
        .groupBy("path", "json_type")
        .agg(
            *(F.sum(name).alias(name) for name in ("occurrences", "pages")),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    observed = written(lookup(observed, declared, ["path"]))
    matching = observed.filter("json_type = declared_type").drop("declared_type")
    parents = matching.selectExpr("path as parent", "last_day as parent_last_day")
    with_parents = declared.withColumn(
        "parent", regexp_extract("path", r"(.*)\.\w+$", 1)
    )
    missing = (
        with_parents.join(parents, "parent")
        .join(matching, "path", "left")
        .filter("last_day is null or last_day < parent_last_day")
        .withColumns({"finding": lit("vanished"), "json_type": col("declared_type")})
    )
    unexpected = observed.filter("not json_type <=> declared_type")
    unexpected = unexpected.withColumn(
        "finding", expr("if(declared_type is null, 'undeclared', 'retyped')")
    )
    return (
        unexpected.unionByName(missing, allowMissingColumns=True)
        .fillna(0, ["occurrences", "pages"])
        .select(
            "path",
            "json_type",
            "finding",
            "declared_type",
            "occurrences",
            "pages",
            "first_day",
            "last_day",
        )
    )

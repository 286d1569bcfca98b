"""Count the paths and types in JSON documents of unknown schema and any depth, using VARIANT values in the JVM."""

import json
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    isnull,
    parse_json,
    try_parse_json,
    when,
)

from clipshelf.operators.lineage import written
from clipshelf.operators.projection import with_columns_once

# Nesting levels exploded per pass without a shuffle. Only deeper nodes are checkpointed for the next pass.
_LEVELS_PER_PASS = 10

_EMPTY_SHAPES_SQL = "cast(array() as array<struct<path string, json_type string>>)"

# Only leaf values need schema_of_variant, and their schema strings are short.
_JSON_TYPE_SQL = """case
    when key is not null then 'object'
    when pos is not null then 'array'
    else coalesce(try_element_at(
        map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null'),
        left(schema_of_variant(node), 2)
    ), 'number')
end"""


def _normalize_json(texts: pa.Array) -> pa.Array:
    """Make JSON parseable as VARIANT, preserving its shape: keep the last of duplicate keys and set numbers to 0."""
    number_parsers = dict.fromkeys(
        ["parse_constant", "parse_float", "parse_int"], lambda _: 0
    )
    return pa.array(
        [
            text and json.dumps(json.loads(text, **number_parsers))
            for text in texts.to_pylist()
        ],
        pa.string(),
    )


def _parse_root_nodes(
    documents: DataFrame, keys: Sequence[str], valid_json: Column
) -> DataFrame:
    """Parse each document into a root ``node`` at path ``$``. Only those with duplicate keys or NaN need Python."""
    text_df = with_columns_once(documents, {"_text": valid_json})
    parsed_df = with_columns_once(text_df, {"_parsed": try_parse_json("_text")})
    with_fallback = parsed_df.select(
        *keys, "_parsed", when(isnull("_parsed"), col("_text")).alias("_refused")
    )
    node = coalesce(
        "_parsed", parse_json(arrow_udf(_normalize_json, "string")("_refused"))
    )
    invalid_shape_sql = "array(named_struct('path', '$', 'json_type', 'invalid'))"
    return with_fallback.select(*keys, node.alias("node")).selectExpr(
        *keys,
        "'$' as path",
        "node",
        f"if(node is null, {invalid_shape_sql}, {_EMPTY_SHAPES_SQL}) as seen",
    )


def _explode_level(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each node with its children. Only the first child carries the ancestors' paths and types in ``seen``."""
    children = nodes.sparkSession.tvf.variant_explode_outer(col("node").outer())
    seen_sql = f"""case
        when node is null then seen
        when pos > 0 then {_EMPTY_SHAPES_SQL}
        else array_append(seen, named_struct('path', path, 'json_type', {_JSON_TYPE_SQL}))
    end"""
    path_sql = "if(pos is null, null, path || if(key is null, '[]', '.' || key))"
    return nodes.lateralJoin(children).selectExpr(
        *keys, f"{path_sql} as path", "value as node", f"{seen_sql} as seen"
    )


def count_shapes(
    documents: DataFrame, keys: Sequence[str], valid_json: Column
) -> DataFrame:
    """Count the ``occurrences`` of each ``path`` and ``json_type`` in the documents, grouped by ``keys``.

    ``valid_json`` is the document's JSON text (NaN and infinities count as numbers), or null if it is invalid. An
    invalid document counts as one value of type ``invalid``. The root path is ``$``; object fields append ``.name``
    and array elements append ``[]``. For duplicate object keys, the last value is used. Documents are never shuffled.
    """
    nodes = _parse_root_nodes(documents, keys, valid_json)
    partial_counts = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _explode_level(nodes, keys)
        pending_shape_sql = "named_struct('path', path, 'json_type', string(null))"
        shapes = nodes.selectExpr(
            *keys,
            f"inline(if(node is null, seen, array_append(seen, {pending_shape_sql})))",
        )
        partial_counts.append(
            written(shapes.groupBy(*keys, "path", "json_type").count())
        )
        if partial_counts[-1].filter("json_type is null").isEmpty():
            break
        nodes = written(nodes.filter("node is not null").drop("seen")).withColumn(
            "seen", expr(_EMPTY_SHAPES_SQL)
        )
    shape_counts = reduce(DataFrame.union, partial_counts).filter(
        "json_type is not null"
    )
    return shape_counts.groupBy(*keys, "path", "json_type").agg(
        F.sum("count").alias("occurrences")
    )

"""Validation and parsing of JSON offer response bodies."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from clipshelf.schemas import OFFER_SCHEMA

# Accept only standard JSON, plus the NaN and Infinity that Python serializers emit for non-finite numbers.
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": "fault",
}


def _response_schema(element_type: str) -> str:
    return f"struct<data struct<list array<{element_type}>>>"


def _wrap_with_sentinels(body: Column | str) -> Column:
    """Wrap a body as ``[sentinel, body, sentinel]``, which parses as such only if the body is one valid JSON value.

    The sentinels are needed because Spark stops after the first value and ignores trailing content. They contain
    the body's hash, so a body cannot spoof them. Spark also accepts extra spellings of infinity; these are
    lowercased so that they fail to parse. Inside strings, this does not affect any value that is inspected.
    """
    sentinel = concat(lit('{"marker":'), xxhash64(body).cast("string"), lit("}"))
    strict_body = replace(
        replace(body, lit("INF"), lit("inf")), lit("+Inf"), lit("+inf")
    )
    return concat(
        lit("["), sentinel, lit(","), strict_body, lit(","), sentinel, lit("]")
    )


def is_valid_json(body: Column | str) -> Column:
    """Check whether a string is exactly one valid JSON value of any type."""
    elements = from_json(_wrap_with_sentinels(body), "array<string>", _JSON_OPTIONS)
    return get(elements, 2).contains(xxhash64(body).cast("string"))


def offer_list(body: Column | str, fields: str = OFFER_SCHEMA) -> Column:
    """Parse the given fields of the offers at ``data.list`` in a valid body; null if there is no such array.

    A single non-object element makes Spark's typed parse return null for the whole array. Only those
    arrays are reparsed element by element, which preserves the remaining offers.
    """
    typed_offers, raw_offers = (
        from_json(body, _response_schema(element_type), _JSON_OPTIONS)["data"]["list"]
        for element_type in (f"struct<{fields}>", "string")
    )
    return coalesce(
        typed_offers, transform(raw_offers, lambda offer: from_json(offer, fields))
    )


def skim_body(body: Column | str) -> Column:
    """Validate a body and count its offers, returning a struct of ``is_json`` and ``offers``.

    ``offers`` is the length of ``data.list``, or null if the body is invalid or has no such array. A single value
    that matches the expected schema is parsed once, with a minimal offer schema. Other bodies take a slower fallback.
    """
    fields = "item_id bigint"
    wrapped_body = concat(lit('{"elements":'), _wrap_with_sentinels(body), lit("}"))
    schema = f"elements array<struct<data struct<list array<struct<{fields}>>>, marker bigint>>, fault string"

    def build_summary(is_json: bool, offers: Column) -> Column:
        return struct(lit(is_json).alias("is_json"), array_size(offers).alias("offers"))

    def validate(parsed: Column) -> Column:
        has_start, has_end = (
            get(parsed["elements"], index)["marker"] == xxhash64(body)
            for index in (0, 2)
        )
        return (
            when(
                parsed["fault"].isNull() & has_start & has_end,
                build_summary(True, parsed["elements"][1]["data"]["list"]),
            )
            .when(is_valid_json(body), build_summary(True, offer_list(body, fields)))
            .otherwise(build_summary(False, lit(None).cast("array<int>")))
        )

    return transform(array(from_json(wrapped_body, schema, _JSON_OPTIONS)), validate)[0]

"""Expressions for extracting IDs and names from URLs and file paths.

URLs are user-entered or scraped, so they may contain unescaped spaces and malformed escapes. Spark's
``parse_url`` rejects these; the functions here parse on a best-effort basis and never raise.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    concat,
    contains,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring_index,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

_SCHEME_AND_HOST = r"^(?:\s*+\p{Alpha}[\p{Alnum}+.-]*+:)?+(?://[^/?#]*)?+"

# Differences between the form encoding produced by ``url_encode`` and URL path encoding.
_FORM_TO_PATH_ENCODING = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def percent_decode(text: Column | str) -> Column:
    """Decode ``%XX`` escapes as UTF-8, leaving plus signs and malformed escapes unchanged."""
    lone_percents_escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    return url_decode(replace(lone_percents_escaped, lit("+"), lit("%2B")))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``_ . - ~ /``."""
    encoded = url_encode(text)
    for form_encoding, path_encoding in _FORM_TO_PATH_ENCODING.items():
        encoded = replace(encoded, lit(form_encoding), lit(path_encoding))
    return encoded


def segments(url: Column | str) -> Column:
    """Split a URL's decoded path into segments, dropping empty and ``.`` segments."""
    path = regexp_extract(url, _SCHEME_AND_HOST + "([^?#]*)", 1)
    decoded_path = when(contains(url, lit("%")), percent_decode(path)).otherwise(path)
    return array_remove(array_remove(split(decoded_path, "/"), ""), ".")


def media_id(url: Column | str) -> Column:
    """Return the last path segment, which identifies a video across URL variants; null if there is none."""
    return try_element_at(segments(url), lit(-1))


def product_tail(link: Column | str) -> Column:
    """Return the last two path segments as ``[shop, product]``; null if there are fewer than two."""
    tail = F.slice(segments(link), -2, 2)
    return nullif(tail, array().cast("array<string>"))


def names_a_product(link: Column) -> Column:
    """Check whether a link's last two path segments contain only ASCII digits; never null."""
    return (
        array_join(product_tail(link), "/").rlike(r"^[0-9]+/[0-9]+\z").eqNullSafe(True)
    )


def product_ids(link: Column | str) -> Column:
    """Parse ``product_tail`` into the numeric IDs used by the marketplace API; null unless both are valid."""
    numeric_segments = F.filter(
        product_tail(link), lambda segment: segment.rlike(r"^[0-9]+\z")
    )
    ids = array_compact(numeric_segments.try_cast("array<bigint>"))
    return nullif(F.slice(ids, -2, 2), array().cast("array<bigint>"))


def path_shop_id(link: Column | str) -> Column:
    """Extract the shop ID after the second slash of the undecoded path, e.g. 12 in ``/product/12/34``."""
    shop_id = regexp_extract(
        link, _SCHEME_AND_HOST + r"[^/?#]*/[^/?#]*/([0-9]+)(?:[/?#]|\z)", 1
    )
    return nullif(shop_id, lit("")).try_cast("bigint")


def product_link(prefix: str, shop_id: Column, item_id: Column) -> Column:
    """Build an item's canonical URL; null if either ID is null."""
    return concat(lit(prefix), shop_id.cast("string"), lit("/"), item_id.cast("string"))


def file_name(path: Column | str) -> Column:
    """Return the part of a plain file path after the last slash."""
    return substring_index(path, "/", -1)


def album(path: Column | str) -> Column:
    """Return the gallery album a file is posted from: the dot-separated part of its name before the extension."""
    return substring_index(substring_index(file_name(path), ".", -2), ".", 1)

"""Minimal HTML parsing to extract the links inside one ``div`` of a saved page."""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    conv,
    decode,
    expr,
    from_json,
    left,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

# Possessive quantifiers and matches that may end at end of input keep every pattern linear-time on malformed HTML.
_SPACE = r" \t\n\f\r"
_TAG_NAME_END = f"(?=[{_SPACE}/>])"
_VALUE = f"""(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+)"""
_ATTRIBUTES = f"(?:[^>=]++|=[{_SPACE}]*+{_VALUE})*+"

# Comments, scripts, styles and other tags are matched only to skip them; group 2 captures div and anchor tags.
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}|\z)"
    f"|((?:a|/?div){_TAG_NAME_END}{_ATTRIBUTES}>)"
    f"|/?[a-z]{_ATTRIBUTES})"
)

# In an attribute, a named entity without a semicolon is only decoded if no letter, digit or = follows it.
_ENTITY_TOKEN_PATTERN = r"(?i)&#(?:[0-9]++|x[0-9a-f]++);?+|&[a-z0-9]*+[;=]?+|[^&]++"

# All HTML named entities, shortest first: Spark map lookups are linear scans, and the common names are short.
_NAMED_ENTITIES = {f"&{name}": html5[name] for name in sorted(html5, key=len)}

# HTML decodes numeric entities 128 to 159 as Windows-1252 where that encoding defines a character.
_CP1252_CHARACTERS = "".join(
    bytes([code]).decode("cp1252", "ignore") or chr(code) for code in range(128, 160)
)


def extract_div_and_anchor_tags(html: Column | str) -> Column:
    """Extract a page's ``div``, ``/div`` and ``a`` tags in document order, without the leading ``<``."""
    return array_remove(regexp_extract_all(html, lit(_MARKUP), 2), "")


def _extract_attribute(tag: Column, tag_name: str, attribute: str) -> Column:
    """Extract an attribute's raw value; empty if the tag name differs or the attribute is missing."""
    separator = f"[{_SPACE}/]*+"
    equals = f"[{_SPACE}]*+=[{_SPACE}]*+"
    other_attribute = (
        f"{separator}(?!{attribute}[{_SPACE}/>=])[^{_SPACE}/>=]++(?:{equals}{_VALUE})?+"
    )
    value = f"""["']?+((?<=")[^"]*|(?<=')[^']*|[^{_SPACE}>]*)"""
    return regexp_extract(
        tag,
        f"(?i)^{tag_name}(?:{other_attribute})*+{separator}{attribute}{equals}{value}",
        1,
    )


def find_div_position(tags: Column | str, div_id: str) -> Column:
    """Return the 1-based position of the first ``div`` with the given id, or 0 if there is none."""
    matches = transform(
        tags,
        lambda tag: tag.contains(div_id)
        & (_extract_attribute(tag, "div", "id") == div_id),
    )
    return array_position(matches, True).cast("int")


def tags_inside_div(tags: Column, position: Column) -> Column:
    """Return the tags after the ``div`` at a 1-based position, through its closing tag or to the end if unclosed."""

    def track_depth(acc: Column, tag: Column) -> Column:
        depth_delta = (
            when(tag.startswith("/"), -1)
            .when(left(tag, lit(1)).isin("d", "D"), 1)
            .otherwise(0)
        )
        next_state = struct(
            (acc["depth"] + depth_delta).alias("depth"), (acc["tags"] + 1).alias("tags")
        )
        return when(acc["depth"] > 0, next_state).otherwise(acc)

    start = position + 1
    initial_state = expr("named_struct('depth', 1, 'tags', 0)")
    return F.slice(
        tags,
        start,
        aggregate(F.slice(tags, start, size(tags)), initial_state, track_depth)["tags"],
    )


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode a numeric entity such as ``&#38;`` or ``&#x26;``. Invalid code points become U+FFFD."""
    decimal = regexp_extract(entity, r"^&#0*([0-9]{1,7});?$", 1).try_cast("int")
    hexadecimal = conv(
        regexp_extract(entity, r"(?i)^&#x0*([0-9a-f]{1,6});?$", 1), 16, 10
    ).try_cast("int")

    def decode_code_point(code_point: Column) -> Column:
        is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
        return (
            when(
                code_point.between(128, 159),
                substr(lit(_CP1252_CHARACTERS), code_point - 127, lit(1)),
            )
            .when(is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32"))
            .otherwise("\ufffd")
        )

    return transform(array(coalesce(decimal, hexadecimal)), decode_code_point)[0]


def _decode_entities(text: Column) -> Column:
    """Decode the HTML entities in an attribute value once, as a browser would. Unknown names are left unchanged."""
    entity_map = from_json(lit(json.dumps(_NAMED_ENTITIES)), "map<string, string>")

    def decode_token(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(
                token.startswith("&"),
                coalesce(try_element_at(entity_map, token), token),
            )
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(_ENTITY_TOKEN_PATTERN), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode_token), "")
    ).otherwise(text)


def extract_hrefs(tags: Column) -> Column:
    """Extract the decoded ``href`` of each anchor tag, or an empty string if it has none."""
    anchors = F.filter(tags, lambda tag: tag.startswith("a") | tag.startswith("A"))
    return transform(
        transform(anchors, lambda tag: _extract_attribute(tag, "a", "href")),
        _decode_entities,
    )

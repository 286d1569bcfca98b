"""Tests for column functions, using explicit cases and Python's standard library as a reference."""

import json
import re
from datetime import date
from decimal import Decimal
from urllib.parse import quote, unquote

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipshelf import PostFormat
from clipshelf.functions import captions, dates, numbers, responses, text, urls
from tests import rows
from tests.helpers import timestamp_at, evaluate, make_df, records

CASES = {
    numbers.digits: {
        "10%": 10,
        "10.5%": 105,
        "-5": 5,
        "Rp 1.000": 1000,
        "9" * 18: 10**18 - 1,
        "1." * 18: int("1" * 18),
        "1.\n" * 19: None,
        "0" * 19: None,
        "٣": None,
        "": None,
        None: None,
    },
    numbers.first_decimal: {
        "4,5%": Decimal("4.5"),
        "-10.25.3": Decimal("10.25"),
        "7. 5": 7,
        "n/a": None,
    },
    text.clean_title: {"A-b c!": "Ab c", "  Kéy\t ": "  Ky ", None: None},
    text.lead_words: {
        "3-in-1 mug": "3 in 1",
        " é_1, 日本½": "é_1 日本½",
        "✨": "",
        None: "",
    },
    text.hashtags: {"a-b,c": "#ab #c", "-": "#", "a, b,": "#a # b #", "": "", None: ""},
    text.keyword_list: {
        "red-cup,,x,": ["red cup", "", "x", ""],
        ",,": [""],
        ",\n": ["", "\n"],
        None: [""],
    },
    urls.segments: {
        "https://s.example/a+b/./c%20d//e%2Ff/?x=/y#z": ["a+b", "c d", "e", "f"],
        " https://s.example/100%/%zz a": ["100%", "%zz a"],
        "https://s.example": [],
        "word": ["word"],
        None: None,
    },
    urls.media_id: {
        "https://v.example/@a/video/7/": "7",
        "https://v.example/": None,
        "": None,
    },
    urls.product_tail: {
        "https://s.example/product/12/34?sp=1": ["12", "34"],
        "https://s.example/12": None,
    },
    urls.product_ids: {
        "/p/012/34": [12, 34],
        "/p/12/+34": None,
        f"/p/12/{2**63}": None,
        "12": None,
    },
    urls.path_shop_id: {
        "https://s.example/product/12/34": 12,
        "/product/012?x": 12,
        f"/product/{2**63 - 1}": 2**63 - 1,
        f"/product/{2**63}": None,
        "https://s.example/m/product/12/34": None,
        "https://s.example/product/12%2F34": None,
        "https://s.example?/product/12": None,
        "https://12/": None,
    },
    urls.album: {
        "x.y/123.mp4": "123",
        "a.b.mp4": "b",
        "noext": "noext",
        ".mp4": "",
        None: None,
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    cases = CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_megabytes_rounds_half_to_even(spark):
    assert evaluate(
        spark, numbers.megabytes, [2**19, 2**19 + 1, 3 * 2**19, 5 * 2**19], "bigint"
    ) == [0, 1, 2, 2]


def test_date_functions_use_utc(spark):
    timestamps = [
        timestamp_at(microseconds=-1),
        timestamp_at(),
        timestamp_at(days=6, hours=23),
    ]
    days = [date(2024, 3, 3), date(2024, 3, 4), date(2024, 3, 10)]
    assert evaluate(spark, dates.utc_day, timestamps, "timestamp") == days
    assert evaluate(spark, dates.utc_week, timestamps, "timestamp") == [
        date(2024, 2, 26),
        days[1],
        days[1],
    ]
    assert evaluate(spark, dates.utc_hour, timestamps, "timestamp") == [23, 0, 23]


def test_build_search_phrase_does_not_duplicate_brand(spark):
    cases = [
        ("Acme Store", "acme  red mug", "acme red mug"),
        ("\u00a0Acme Store", "1 2 3 4 5 6 7 8 9", "Acme 1 2 3 4 5 6 7"),
        (None, "mug", " mug"),
        ("Acme", None, "Acme "),
        ("", "", ""),
    ]
    df = make_df(spark, "shop string, title string, expected string", cases)
    for row in records(df.withColumn("phrase", text.search_phrase("shop", "title"))):
        assert row["phrase"] == row["expected"]


@given(st.lists(st.text() | st.text("a/~*+ %2F7E()é"), min_size=40))
def test_percent_encode_matches_urllib_quote(spark, texts):
    assert evaluate(spark, urls.percent_encode, texts) == [
        quote(value) for value in texts
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([*"%+ é2Fz/", "%C3", "%A9", "%25", "%2f"])).map(
            "".join
        ),
        min_size=40,
    )
)
def test_percent_decode_matches_urllib_unquote(spark, texts):
    assert evaluate(spark, urls.percent_decode, texts) == [
        unquote(value) for value in texts
    ]


@given(st.lists(st.text("0123456789.%-\n"), min_size=40))
def test_digits_ignores_non_digit_characters(spark, texts):
    digit_strings = ["".join(re.findall("[0-9]", value)) for value in texts]
    assert evaluate(spark, numbers.digits, texts) == [
        int(digits) if 0 < len(digits) < 19 else None for digits in digit_strings
    ]


@given(st.lists(st.tuples(st.integers(0, 200), st.integers(0, 200)), min_size=40))
def test_caption_stays_within_length_limit_when_tags_fit(spark, lengths):
    post_format = PostFormat()
    df = make_df(
        spark,
        "title string, tags string",
        [("t" * title_len, "😀" * tags_len) for title_len, tags_len in lengths],
    )
    df = df.withColumn("part", captions.title_part("title", "tags", post_format))
    for row in records(
        df.withColumn(
            "caption",
            captions.build_caption("part", "tags", post_format, F.length("title")),
        )
    ):
        max_title_len = 81 - len(row["tags"])
        title, *campaign_tags, tags = row["caption"].split(" ")
        assert (title, sorted(campaign_tags), tags) == (
            row["title"][:max_title_len],
            sorted(post_format.campaign_tags),
            row["tags"],
        )
        assert len(row["caption"]) <= 150 or max_title_len < 0


def reference_parse_body(body: str | None) -> dict:
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return {"is_json": False, "offers": None}
    match value:
        case {"data": {"list": list(offers)}}:
            return {"is_json": True, "offers": len(offers)}
    return {"is_json": True, "offers": None}


def test_response_validation_matches_reference_json_parser(spark):
    # Synthetic responses, truncated at every length and malformed in other ways.
    valid_body = rows.make_response_body(rows.listing(name='é"\\'), None)
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)] + [
        valid_body[start:] for start in range(30)
    ]
    bodies += [
        valid_body + suffix
        for suffix in (
            " \n",
            "x",
            "}",
            "]",
            ",",
            valid_body,
            f",{valid_body}",
            ',"k":1',
        )
    ]
    bodies += [
        None,
        "null",
        "3",
        '"text"',
        f"[{valid_body}]",
        valid_body.replace('"code"', "'code'"),
        '{"a":"\n"}',
        '{"a":01}',
    ]
    bodies += [
        f'{{"data":{data}}}'
        for data in ("null", "[]", '"x"', '{"list":"[]"}', '{"list":{}}', '{"list":""}')
    ]
    bodies += [
        rows.make_response_body(1, "x", [], {"item_id": "text"}, {"item_id": 2**70}),
        rows.make_response_body({"rating": float("nan")}),
    ]
    bodies += [
        valid_body + suffix
        for suffix in ('],"x":[1', '],"elements":[1,1', ',{"marker":1}]}', ",1]")
    ]
    literals = (
        "Infinity",
        "-Infinity",
        "+INF",
        "-INF",
        "INF",
        "+Infinity",
        "nan",
        "-NaN",
        '"+INF"',
        "+1",
    )
    bodies += [
        f'{{"data":{{"list":[{{"x":{literal}}}]}}}}' for literal in literals
    ] + list(literals)
    assert dict(zip(bodies, evaluate(spark, responses.skim_body, bodies))) == {
        body: reference_parse_body(body) for body in bodies
    }


def test_type_mismatch_does_not_affect_other_values(spark):
    bodies = [
        rows.make_response_body(rows.listing(1, stock="many"), rows.listing(2)),
        rows.make_response_body(7, rows.listing(3)),
    ]
    offer_lists = evaluate(spark, responses.offer_list, bodies)
    assert [[offer["item_id"] for offer in offers] for offers in offer_lists] == [
        [1, 2],
        [None, 3],
    ]

"""The shapes of responses against a plain walk. The damaged bodies here are made up for the tests."""

import json
from collections import Counter
from collections.abc import Iterator

from clipshelf.plans import reports
from tests.helpers import timestamp_at
from tests.rows import make_response_body, listing, make_offer_page

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}


def iter_json_paths(value, path: str = "$") -> Iterator[tuple[str, str]]:
    yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_paths(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_paths(element, f"{path}[]")


def test_reports_date_ranges_for_renamed_and_retyped_fields(report):
    bodies = [
        '{"stock": 1, "price": "5"}',
        '{"stock": 2, "price": "6"}',
        '{"in_stock": 3, "price": 7}',
    ]
    pages = [
        make_offer_page(day, body, fetched_at=timestamp_at(days=day, hours=23))
        for day, body in enumerate(bodies)
    ]
    day1, day2, day3 = (timestamp_at(days=day).date() for day in range(3))
    date_ranges = set(
        report(
            reports.response_shape_drift,
            "path json_type first_day last_day",
            offer_pages=pages,
        )
    )
    assert date_ranges == {
        ("$", "object", day1, day3),
        ("$.stock", "number", day1, day2),
        ("$.in_stock", "number", day3, day3),
        ("$.price", "string", day1, day2),
        ("$.price", "number", day3, day3),
    }


def test_reports_mismatches_with_declared_schema(report):
    drifted = listing(item_id="7", seller_commission_rate=None)
    drifted["url"] = drifted.pop("product_link")
    pages = [
        make_offer_page(0, make_response_body(listing())),
        make_offer_page(
            1, make_response_body(drifted, drifted), fetched_at=timestamp_at(days=1)
        ),
    ]
    pages += [
        make_offer_page(2, make_response_body(), fetched_at=timestamp_at(days=2)),
        make_offer_page(3, "<html>", fetched_at=timestamp_at(days=3)),
    ]
    mismatches = report(
        reports.response_schema_misfits,
        "path json_type finding occurrences",
        offer_pages=pages,
    )
    assert [
        (path.removeprefix("$.data.list[]."), *rest) for path, *rest in mismatches
    ] == [
        ("$.code", "number", "undeclared", 3),
        ("item_id", "number", "vanished", 1),
        ("item_id", "string", "retyped", 2),
        ("product_link", "string", "vanished", 1),
        ("seller_commission_rate", "string", "vanished", 1),
        ("url", "string", "undeclared", 2),
    ]


def test_json_path_counts_match_reference_traversal(report):
    valid = [
        '{"a": {"gone": 1}, "a": [null, {}, [], "1", true], "A": 1}',
        '{"a.b": 1, "a": {"b": 2.5}, "": {"": 0}, "\\u00e9\\n": 1e999, "a[]": '
        + "1" * 50
        + "}",
        '[NaN, -Infinity, "NaN", [[1, 2], [3]]]',
        '{"deep": [0, ' * 12 + '1e999, {"last": null}' + "]}" * 12,
        " null ",
        '"text"',
    ]
    invalid = [None, "", "{", "{} {}", "1]", "[nan]", "[+INF]", "{'a': 1}", "<html>"]
    pages = [
        make_offer_page(page_id, body) for page_id, body in enumerate(valid + invalid)
    ]

    counts_per_page = [Counter(iter_json_paths(json.loads(body))) for body in valid] + [
        Counter([("$", "invalid")])
    ] * len(invalid)
    totals = sum(counts_per_page, Counter())
    expected = [
        (
            *path_and_type,
            totals[path_and_type],
            sum(path_and_type in counts for counts in counts_per_page),
            len(pages),
        )
        for path_and_type in totals
    ]
    columns = "path json_type occurrences pages day_pages"
    assert report(
        reports.response_shape_drift, columns, offer_pages=pages + pages[:7] * 2
    ) == sorted(expected)

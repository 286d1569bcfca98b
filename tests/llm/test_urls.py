"""Tests for URL rule matching against a linear scan of all rules."""

import random
import re

import numpy as np
import pyarrow as pa

from clipshelf.llm.queries import URL_RULES
from clipshelf.llm.urls import build_index, apply_url_rules, probe_segment
from tests.helpers import make_df
from tests.llm.corpus import collect_checked_rows, with_conflicting_columns

RULE_SCHEMA = "verdict string, host string, path string"


def judged(spark, rules, urls, **options) -> list[tuple]:
    pages = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string", enumerate(urls))
    ).selectExpr("*", "'old' as rule")
    rows = collect_checked_rows(
        apply_url_rules(
            pages, build_index(make_df(spark, RULE_SCHEMA, rules), **options)
        ).orderBy("page_id")
    )
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://a.example.com/en/1?x=/y#z": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "HTTP://WWW.Example.COM/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://É.net/es/\n": ("É.net", "/es/\n", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.com?/en/": ("x.com", "", None, "allow"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "a?b://net/fr/c://d": ("net", "/fr/c://d", "net/fr/", "block"),
        "://"
        + "a." * 50_000
        + "net/fr/": ("a." * 50_000 + "net", "/fr/", "net/fr/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, URL_RULES, [*expected, *expected]) == [*expected.values()] * 2


def test_multi_segment_index_matches_linear_scan(spark):
    rng = random.Random(0)

    def generate_host_and_path(max_depth: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc"], k=rng.randint(1, max_depth)))
        return host, "/" + "".join(rng.choices("xy/é", k=rng.randint(1, max_depth)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(300)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if re.search(rf"(^|\.){re.escape(domain)}$", host)
            and path.startswith(prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:])
        )
    assert (
        judged(
            spark,
            rules,
            [f"http://{host}{path}" for host, path in url_parts],
            segment_rules=60,
        )
        == expected
    )


def test_hash_collisions_are_resolved_by_string_comparison():
    rules = {
        "rule": ["a/", "b/", "c/"],
        "digest": [-1, 5, 5],
        "verdict": ["allow", "allow", "block"],
    }
    matches = probe_segment(
        pa.record_batch(rules),
        np.array([5, 5, -1, 9]),
        pa.array(["c/", "z/", "a/", "a/"]),
    )
    assert matches.select(["candidate", "verdict"]).to_pydict() == {
        "candidate": [0, 2],
        "verdict": ["block", "allow"],
    }


def test_handles_invalid_rules_and_empty_tables(spark):
    invalid_rules = [
        ("block", None, "/"),
        (None, "net", "/"),
        ("deny", "net", "/"),
        ("block", "ne", "t/"),
    ]
    assert judged(spark, invalid_rules, ["http://net/"]) == [
        ("net", "/", None, "allow")
    ]
    assert judged(spark, [("block", "NET", None)], ["http://a.net"]) == [
        ("a.net", "", "net", "block")
    ]
    assert judged(spark, URL_RULES, []) == []

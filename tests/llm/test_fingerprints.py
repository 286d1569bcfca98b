"""Test the properties of multiset hash fingerprints."""

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql.functions import lit

from clipshelf.llm.fingerprints import (
    LANES,
    fingerprint_of,
    fingerprint_similarity,
    update_fingerprint,
    with_fingerprints,
)
from tests.helpers import evaluate, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_checked_rows,
)


def plain_fingerprint(text: str | None) -> str:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").split("\n")
        if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(lane.to_bytes(4, "little"), 42)
        for lane in range(1, LANES + 1)
    ]
    lanes = [
        [xxhash.xxh64_digest(digest, seed)[:2] for digest in digests] for seed in seeds
    ]
    return "".join(
        f"{sum(int.from_bytes(high_bytes, signed=True) | 1 for high_bytes in lane) % 2**32:08x}"
        for lane in lanes
    )


def test_fingerprints_match_python_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "again\n" * 3000,
        random_text(random.Random(0), 100_000),
    ]
    fingerprinted_df = with_fingerprints(documents(spark, enumerate(texts)))
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(fingerprinted_df))
    assert [
        row["fingerprint"]
        for row in collect_checked_rows(fingerprinted_df.orderBy("doc_id"))
    ] == list(map(plain_fingerprint, texts))
    assert collect_checked_rows(with_fingerprints(documents(spark, []))) == []


def test_fingerprint_ignores_order_but_not_multiplicity(spark):
    original, shuffled, *others = evaluate(
        spark, fingerprint_of, ["a\nb\nb", "b\n\na\nb\n", "a\nb", "a\na\nb", "a\nbb"]
    )
    assert original == shuffled and len({original, *others}) == 4


def test_incremental_update_matches_recomputed_fingerprint(spark):
    def apply_edit(edit):
        return update_fingerprint(
            fingerprint_of(edit[0]), inserted=edit[1], deleted=edit[2]
        )

    edits = [["a\nb\nb", "c\nd", "b"], ["a", None, "a"], [None, "a", None]]
    assert evaluate(spark, apply_edit, edits, "array<string>") == list(
        map(plain_fingerprint, ["d\nc\nb\na", "", "a"])
    )
    assert evaluate(
        spark,
        lambda null_col: update_fingerprint(
            null_col, inserted=lit("a"), deleted=null_col
        ),
        [None],
    ) == [None]


def test_similarity_approximates_paragraph_jaccard_index(spark):
    def make_paragraphs(start: int) -> str:
        return "\n".join(f"paragraph {i}" for i in range(start, start + 100))

    def compute_similarity(pair):
        return fingerprint_similarity(fingerprint_of(pair[0]), fingerprint_of(pair[1]))

    shifts = (5, 25, 60, 100)
    pairs = [
        ["", None],
        ["a", "a"],
        ["", "a"],
        *([make_paragraphs(0), make_paragraphs(shift)] for shift in shifts),
    ]
    actual = evaluate(spark, compute_similarity, pairs, "array<string>")
    assert actual[:3] == [1, 1, 0]
    assert actual[3:] == pytest.approx(
        [(100 - shift) / (100 + shift) for shift in shifts], abs=0.15
    )
    assert evaluate(
        spark,
        lambda null_col: fingerprint_similarity(null_col, fingerprint_of(null_col)),
        [None],
    ) == [None]

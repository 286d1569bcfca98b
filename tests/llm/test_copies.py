"""Test exact deduplication (a tree merge of sorted digest runs) against a dictionary-based reference."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import bitwise_not, length

from clipshelf.llm.copies import mark_exact_duplicates, tree_merge_runs
from tests.helpers import get_executed_plan, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_checked_rows,
)


def reference_duplicate_marks(rows: list[tuple], select_keep_id=min) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    marks = Counter()
    for doc_id, text in rows:
        ids = ids_by_text[text or ""]
        keep_id = select_keep_id(
            (candidate_id for candidate_id in ids if candidate_id is not None),
            default=None,
        )
        sha256 = hashlib.sha256((text or "").encode()).hexdigest()
        marks[doc_id, text, keep_id, len(ids), doc_id == keep_id, sha256] += 1
    return marks


def collect_duplicate_marks(marked_df) -> Counter:
    return Counter(tuple(row.values()) for row in collect_checked_rows(marked_df))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    long_text = random_text(rng, 200_000)
    texts = [*EDGE_CASE_TEXTS, "X", "x ", *(random_text(rng, 2) for _ in range(150))]
    rows = [(rng.randrange(-(2**63), 2**63), rng.choice(texts)) for _ in range(400)]
    rows += [(doc_id, "held by a third of all rows") for doc_id in range(200)]
    rows += [
        (-(2**63), long_text),
        (2**63 - 1, long_text),
        (900, long_text + "."),
        (901, None),
        (902, ""),
    ]
    return [
        *rows,
        (None, "x"),
        (None, "unnamed"),
        (None, "unnamed"),
        (7, "twice"),
        (7, "twice"),
        (None, "alone"),
    ]


@pytest.mark.parametrize(("fan_in", "partitions"), [(2, 7), (3, 10), (4, 1)])
def test_matches_reference_for_any_fan_in_and_partition_count(
    spark, configure, rows, fan_in, partitions
):
    configure(
        {
            "spark.sql.shuffle.partitions": str(partitions),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    assert collect_duplicate_marks(
        mark_exact_duplicates(documents(spark, rows).repartition(9), fan_in=fan_in)
    ) == reference_duplicate_marks(rows)


def test_colliding_digests_never_merge_different_texts(spark, rows):
    marked_df = mark_exact_duplicates(
        documents(spark, rows),
        bitwise_not("doc_id"),
        digest=lambda text: length(text) % 3,
    )
    assert collect_duplicate_marks(marked_df) == reference_duplicate_marks(rows, max)


def test_every_round_merges_sorted_runs_in_the_jvm(spark, configure):
    configure(
        {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.enabled": "false"}
    )
    merged_df = tree_merge_runs(
        spark.range(0, 64, 1, 8).selectExpr(
            "id % 4 as digest", "struct(id) identifier"
        ),
        ["digest"],
        2,
    )
    plan = get_executed_plan(merged_df)
    assert (
        plan.count("Exchange") == 3
        and "HashAggregate" not in plan
        and "Python" not in plan
    )
    assert collect_tuples(merged_df, "digest", "identifier.id", "copies") == [
        (i, i, 16) for i in range(4)
    ]


def test_overwrites_conflicting_columns_and_handles_empty_input(spark):
    docs = documents(spark, [(1, "a", "old"), (2, "a", "old")], ", kept string")
    assert collect_tuples(mark_exact_duplicates(docs), "doc_id", "kept") == [
        (1, True),
        (2, False),
    ]
    assert collect_checked_rows(mark_exact_duplicates(documents(spark, []))) == []

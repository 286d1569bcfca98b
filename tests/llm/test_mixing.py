"""Test source targets against iterative budget reallocation, and check the invariants of dependent rounding."""

import random
from collections import Counter

import numpy as np
import pytest

from clipshelf.llm.mixing import (
    weights_by_name,
    pivotal_sample,
    plan_mix,
    explode_copies,
    round_robin_weights,
)
from tests.helpers import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_checked_rows,
    split_words,
)


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    capped_targets = {}
    while uncapped_sources := sizes.keys() - capped_targets.keys():
        budget_per_weight = (budget - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        sources_over_cap = {
            source
            for source in uncapped_sources
            if weights[source] * budget_per_weight > max_copies * sizes[source]
        }
        if not sources_over_cap:
            return capped_targets | {
                source: weights[source] * budget_per_weight
                for source in uncapped_sources
            }
        capped_targets |= {
            source: max_copies * sizes[source] for source in sources_over_cap
        }
    return capped_targets


def test_deep_rounding_tree_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    counts = {"Z": 90, "a": 700, "b": 5, "é": 200, "\uffff": 150, "😀": 300, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (doc_id, "w\u00a0w " * rng.randint(1, 40), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(-1 - i, text, "b") for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (-20, " ", "blank")
    ]
    docs = documents(spark, rows, ", source string")

    def collect_plan(docs) -> list[dict]:
        plan_df = plan_mix(
            docs, round_robin_weights([3, 1, 2]), share=1.5, max_copies=2, fan_in=16
        )
        return collect_checked_rows(plan_df.orderBy("doc_id"))

    actual = collect_plan(docs)
    sizes, sampled_sizes = Counter(), Counter()
    for row in actual:
        assert (
            row["size"] == len(split_words(row["text"]))
            and row["taken"] == row["size"] * row["copies"]
        )
        sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, [3, 1, 2] * 3)), 1.5 * sizes.total(), 2
    )

    assert len(actual) == len(rows)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 20 for source in sizes)
    for row in actual:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert (
            abs(row["copies"] - (row["size"] and row["target"] / row["source_size"]))
            < 1
        )
    assert collect_plan(docs.repartition(7)) == actual


def test_mix_with_named_weights_and_duplicate_rows_explodes_into_copies(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, None),
        (2, "d", "unnamed"),
    ]
    plan_df = plan_mix(
        documents(spark, rows, ", source string"),
        weights_by_name({"x": 1, None: 1}),
        share=9,
        max_copies=2,
    )
    assert collect_tuples(explode_copies(plan_df), "doc_id", "copy_no") == [
        (None, 0),
        (None, 1),
        (1, 0),
        (1, 0),
        (1, 1),
        (1, 1),
    ]


def test_handles_empty_corpus(spark):
    assert (
        collect_checked_rows(
            plan_mix(documents(spark, [], ", source string"), round_robin_weights([1]))
        )
        == []
    )


def test_pivotal_sampling_preserves_weighted_total_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = np.array([0.1, 0.5, 0.5, 0.9, 0.3, 0.0, 1.0])
    sizes = np.array([7, 1, 30, 4, 4, 9, 2])
    samples = np.array(
        [
            pivotal_sample(probabilities, sizes, rng.integers(1 << 62, size=7))
            for _ in range(4000)
        ]
    )
    assert np.allclose(samples @ sizes, probabilities @ sizes)
    assert (((samples > 0) & (samples < 1)).sum(axis=1) <= 1).all()
    assert np.allclose(samples.mean(axis=0), probabilities, atol=0.03)

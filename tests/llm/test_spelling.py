"""Tests for spelling variant grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import numpy as np
import pytest
from pyspark.sql.functions import lit

from clipshelf.llm.pivots import Prefixes, select_pivots
from clipshelf.llm.spelling import count_words, group_spellings
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def is_within_one_edit(word: str, other: str) -> bool:
    if word == other or abs(len(word) - len(other)) > 1:
        return False
    pos = len(commonprefix([word, other]))
    return (
        word[pos + 1 :] in (other[pos + 1 :], other[pos:])
        or word[pos:] == other[pos + 1 :]
    )


def reference_spelling_groups(
    counts: Counter, min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if is_within_one_edit(word, other)]
        for word in vocab
    }
    most_frequent = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in most_frequent.items()
        if vocab[other] >= 2 * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            vocab.get(parents.get(word)),
        )
        for word, n in vocab.items()
    )


def groups(spark, counts: Counter, **options) -> list[tuple]:
    occurrences = make_df(
        spark,
        "word string, n bigint",
        [("uncounted", None), *product(counts.elements(), [1])],
    )
    return collect_tuples(
        group_spellings(
            with_conflicting_columns(occurrences).withColumn("form", lit("mine")),
            **options,
        )
    )


@pytest.mark.parametrize("longest_list", [12, 200_000])
def test_groups_match_reference_for_dense_clusters_and_edge_case_words(
    spark, configure, longest_list
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(8)
    words = [
        "".join(letters)
        for length in (4, 5, 6, 7)
        for letters in product("ab", repeat=length)
    ]
    for _ in range(250):
        word = "".join(rng.choices("abcdeé語😀￿\n", k=rng.randint(4, 11)))
        pos = rng.randrange(len(word))
        words += [
            word,
            word[:pos] + word[pos + 1 :],
            word[:pos] + rng.choice("a😀￿") + word[pos + 1 :],
        ]
    counts = Counter(
        {word: rng.choice([1, 2, 2, 4, 9, 20]) for word in [*words, None, ""]}
    )
    actual = groups(spark, counts, min_length=4, min_count=2, longest_list=longest_list)
    assert actual == reference_spelling_groups(counts, 4, 2)


def test_handles_long_chains_ties_and_very_long_words(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts = Counter({"chain" + "s" * step: 3 * 2**step for step in range(7)})
    counts.update(
        {"tied-a": 3, "tied-é": 6, "tied-z": 6, "seldom": 2, "seldon": 50, "tiny": 9}
    )
    counts.update(
        {
            "a" * 200_000: 6,
            "a" * 200_001: 3,
            "a" * 100_000 + "b" + "a" * 99_999: 3,
            "bb" + "a" * 199_998: 3,
        }
    )
    assert groups(spark, counts) == reference_spelling_groups(counts)


def test_selects_lowest_cost_non_overlapping_pivot_pair():
    # In both 8-character words, the rarest bigram is the third and overlaps the second; in the first word, also the fourth.
    weights = np.array([[1, 5, 6], [1, 5, 6]])
    heads = np.array([[4, 3, 5], [4, 3, 8]])
    left, right = select_pivots(
        Prefixes(weights, weights, heads, 10 - heads), np.array([8, 8])
    )
    assert list(zip(left, right)) == [(1, 2), (0, 2)]


def test_count_words_extracts_latin_tokens_and_lowercases_only_ascii(spark):
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *[(None, "ÉCOLE d'Été×2, OK")] * 2,
            (9, "Long " * 300_000),
        ],
    )
    actual = dict(collect_tuples(count_words(docs).groupBy("word").sum("n")))
    assert actual == {
        "x": 1,
        "né": 1,
        "a": 1,
        "b": 1,
        "École": 2,
        "d": 2,
        "Été×": 2,
        "ok": 2,
        "long": 300_000,
    }


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "12")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert collect_tuples(group_spellings(count_words(documents(spark, rows)))) == []

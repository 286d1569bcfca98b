"""Test Jaccard near-duplicate components against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest

from clipshelf.llm import prefix_tree
from clipshelf.llm.arrays import lengths_to_offsets, union_sets
from clipshelf.llm.jaccard import drop_near_duplicates, with_jaccard_components
from clipshelf.llm.shingles import build_ordered_sets
from tests.helpers import records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    random_text,
    collect_checked_rows,
    split_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, min(len(words), 1)))
    }


def find_similar_pairs(sets: dict[int, set], percent: int) -> list[tuple[int, int]]:
    pairs = combinations(sets, 2)
    return [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0
    ]


def reference_jaccard_components(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = reference_connected_components(
        sets, find_similar_pairs(sets, percent)
    )
    return sorted((doc_id, len(sets[doc_id]), component_ids[doc_id]) for doc_id in sets)


def run_jaccard_dedup(spark, rows: list[tuple], **options) -> list[tuple]:
    result = collect_checked_rows(
        with_jaccard_components(documents(spark, rows), **options).orderBy(
            "doc_id", "n_shingles"
        )
    )
    return [(row["doc_id"], row["n_shingles"], row["component_id"]) for row in result]


def make_near_duplicate_docs(rng: random.Random) -> list[tuple]:
    """Generate documents with varying numbers of edits, transitive duplicates, truncations and a shared passage."""
    shared_passage = random_text(rng, 60)
    texts = [random_text(rng, n_words) for n_words in (3, 5, 9, 30, 60, 90, 120, 200)]
    texts += [
        f"{shared_passage} {random_text(rng, rng.randint(1, 30))}" for _ in range(40)
    ]
    for _ in range(250):
        words = rng.choice(texts[:8] if rng.random() < 0.6 else texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["one", "TWO", "two"])
        separator = rng.choice(" \n\t")
        length = len(words) - rng.choice([0, 0, 1, len(words) // 5])
        texts.append(separator.join(words[:length] or words))
    texts += EDGE_CASE_TEXTS * 2
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "chunk_tokens"),
    [(5, 80, 250_000), (5, 80, 150), (2, 65, 4000)],
)
def test_components_match_reference_for_any_chunk_size(
    spark, width, percent, chunk_tokens
):
    rows = make_near_duplicate_docs(random.Random(chunk_tokens))
    actual = run_jaccard_dedup(
        spark, rows, width=width, threshold=percent / 100, chunk_tokens=chunk_tokens
    )
    assert actual == reference_jaccard_components(rows, width, percent)


@pytest.mark.parametrize(
    ("width", "percent", "chunk_tokens"), [(5, 80, 250_000), (2, 65, 4000)]
)
def test_counts_each_link_once_for_any_chunk_size(spark, width, percent, chunk_tokens):
    rows = make_near_duplicate_docs(random.Random(percent))
    links = find_similar_pairs(
        {doc_id: shingles(text, width) for doc_id, text in rows}, percent
    )
    degrees = Counter(chain.from_iterable(links))
    rows += [rows[0], (None, rows[0][1])]
    actual = collect_checked_rows(
        with_jaccard_components(
            documents(spark, rows), width, percent / 100, chunk_tokens, count_links=True
        )
    )
    expected = Counter((doc_id, degrees[doc_id]) for doc_id, _ in rows)
    assert Counter((row["doc_id"], row["n_links"]) for row in actual) == expected


def test_tree_aggregation_of_counts_over_many_blocks_matches_reference(
    spark, monkeypatch
):
    monkeypatch.setattr("clipshelf.llm.shingles._BLOCK_BYTES", 6000)
    monkeypatch.setattr("clipshelf.llm.shingles._FAN_IN", 4)
    rows = make_near_duplicate_docs(random.Random(0))
    assert run_jaccard_dedup(spark, rows) == reference_jaccard_components(rows)


def test_exact_duplicates_collapse_to_one_set_per_block(spark):
    duplicate_docs = documents(
        spark, [(doc_id, "the same few words") for doc_id in range(3000)]
    )
    actual = records(build_ordered_sets(duplicate_docs, 5, Fraction(4, 5)))
    ids_with_tokens = {row["doc_id"] for row in actual if row["tokens"]}
    assert len(actual) == 3000 and ids_with_tokens == {row["leader"] for row in actual}
    assert (
        0 in ids_with_tokens
        and len(ids_with_tokens) <= spark.sparkContext.defaultParallelism
    )


def test_threshold_is_inclusive_and_texts_are_not_truncated(spark):
    words = [f"w{i}" for i in range(30_000)]
    long_text = " ".join(words[100:])
    rows = [
        (1, " ".join(words[:14])),
        (2, " ".join(words[:12])),
        (3, " ".join(words[20:34])),
        (4, " ".join(words[20:31])),
        (5, long_text),
        (6, long_text + " more"),
        (7, " ".join(words[100:20_000] + words[:20_000:-1])),
        (8, "Élan"),
        (9, "élan"),
        (10, "éLAN"),
        (11, "y" * 100_000 + "a"),
        (12, "y" * 100_000 + "b"),
    ]
    assert [component for _, _, component in run_jaccard_dedup(spark, rows)] == [
        1,
        1,
        3,
        4,
        5,
        5,
        7,
        8,
        9,
        9,
        11,
        12,
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (4, None),
    ]
    assert [component for _, _, component in run_jaccard_dedup(spark, rows)] == [
        None,
        None,
        1,
        1,
        1,
        1,
        1,
        4,
    ]
    deduplicated = collect_checked_rows(
        drop_near_duplicates(documents(spark, rows)).orderBy("doc_id")
    )
    assert [tuple(row.values()) for row in deduplicated] == [
        (None, "a b"),
        (None, "a b"),
        (1, "a b"),
        (4, None),
    ]


def test_handles_empty_corpus(spark):
    assert (
        run_jaccard_dedup(spark, [])
        == run_jaccard_dedup(spark, [], count_links=True)
        == []
    )


@pytest.mark.parametrize("seed", range(30))
def test_prefix_tree_links_match_brute_force(seed, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_TABLE_CELLS", 100)
    rng = random.Random(seed)
    sets = [set(rng.sample(range(12), rng.randint(1, 11))) for _ in range(40)]
    sizes = np.array([len(tokens) + rng.randint(0, 1) for tokens in sets])
    indexed, probes = (np.array(rng.sample(range(40), 25)) for _ in range(2))
    tokens = np.concatenate([sorted(tokens) for tokens in sets])
    roots = np.arange(40)
    offsets = lengths_to_offsets([len(tokens) for tokens in sets])
    join_args = (tokens, offsets, sizes, indexed, probes, roots, Fraction(3, 4))
    links = [
        (a, b)
        for a in indexed
        for b in probes
        if 7 * len(sets[a] & sets[b]) >= 3 * (sizes[a] + sizes[b])
    ]

    actual = [
        (a, *link)
        for a, neighbours, rarest_tokens in prefix_tree.find_links(*join_args)
        for link in zip(neighbours, rarest_tokens)
    ]
    assert sorted(actual) == sorted(
        (a, b, min(sets[a] & sets[b])) for a, b in links if a != b
    )
    for a, neighbours, _ in prefix_tree.find_links(*join_args):
        union_sets(roots, neighbours, np.full(len(neighbours), a))
    assert roots.tolist() == list(
        reference_connected_components(range(40), links).values()
    )

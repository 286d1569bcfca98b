"""Tests comparing BM25 ranking with brute-force scoring, and ball tree search with dense dot products."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clipshelf.llm.arrays import lengths_to_offsets
from clipshelf.llm.ball_tree import SparseVectors, search_top_k, build_tree
from clipshelf.llm.search import Bm25Params, SearchLimits, rank_documents
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return [
        term.encode().lower()
        for term in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def reference_bm25_ranking(
    docs: list[tuple], items: list[tuple], top_k: int, k1: int = 20, b: int = 50
) -> Counter:
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    queries = defaultdict(set)
    for item_id, text in items:
        queries[item_id].update(tokenize(text))

    def score(query: set, term_freqs: Counter) -> int:
        length_norm = k1 * (100 - b + b * term_freqs.total() * num_docs // total_terms)
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query & term_freqs.keys()
        )

    ranking = Counter()
    for item_id, query in queries.items():
        top_docs = sorted(
            (-score(query, term_freqs), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:top_k]
        ranking.update(
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_docs, 1)
            if neg_score
        )
    return ranking


def run_ranking(spark, docs: list[tuple], items: list[tuple], *options) -> Counter:
    queries = with_conflicting_columns(
        make_df(spark, "item_id bigint, text string", items)
    )
    return Counter(
        collect_tuples(rank_documents(documents(spark, docs), queries, *options))
    )


@pytest.mark.parametrize(
    ("count", "scoring", "limits"),
    [
        (50, Bm25Params(), SearchLimits()),
        (
            3,
            Bm25Params(12, 75),
            SearchLimits(block_terms=60, shard_entries=90, leaf_rows=2),
        ),
    ],
)
def test_ranking_matches_brute_force_bm25(spark, configure, count, scoring, limits):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 150_000),
        "BA-de_fi 7x É é",
        *["ba de tied"] * 120,
    ]
    texts += [random_text(rng, rng.randint(1, 40)) for _ in range(250)]
    docs = list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs += [docs[-1], (None, "ba de tied"), (None, "unnamed")]
    query_texts = [
        *EDGE_CASE_TEXTS,
        "tied",
        "TIED ba ba",
        "É 7X",
        "absent",
        *(random_text(rng, 9) for _ in range(12)),
    ]
    items = [*enumerate(query_texts), (None, "unnamed"), (None, "go"), (7, "ku")]
    expected = reference_bm25_ranking(docs, items, count, scoring.k1, scoring.b)
    assert run_ranking(spark, docs, items, count, scoring, limits) == expected


@pytest.mark.parametrize(
    ("docs", "items"),
    [
        ([], [(1, "a")]),
        ([(1, "a")], []),
        ([(1, None), (2, "b")], [(1, "a"), (2, None)]),
    ],
)
def test_returns_no_rows_when_nothing_matches(spark, docs, items):
    assert not run_ranking(spark, docs, items)


def test_term_in_every_document_of_large_corpus_has_zero_idf(spark):
    docs = [(doc_id, "all" if doc_id else "all one") for doc_id in range(1000)]
    assert {
        row[:3] for row in run_ranking(spark, docs, [(1, "all"), (2, "all one")])
    } == {(2, 1, 0)}


def build_tree_from_dense(dense: np.ndarray, leaf_rows: int):
    rows, dimensions = np.nonzero(dense)
    vectors = SparseVectors(
        dimensions,
        dense[rows, dimensions],
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
    )
    return build_tree(vectors, dense.shape[1], leaf_rows)


def iter_tree_nodes(node):
    yield node
    for child in node.children:
        yield from iter_tree_nodes(child)


@pytest.mark.parametrize("highest", [3, 1_000_000])
def test_rounded_upper_bound_covers_every_score_in_node(highest):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, highest + 1, (150, 6)) * (rng.random((150, 6)) < 0.5)
    dense = dense[dense.any(axis=1)]
    root = build_tree_from_dense(dense, 2)
    for query in rng.integers(0, 30_000, (30, 6)) * (rng.random((30, 6)) < 0.6):
        dimensions, scores = np.flatnonzero(query), dense @ query
        assert all(
            node.ceiling(dimensions, query[dimensions]) >= scores[node.rows].max()
            for node in iter_tree_nodes(root)
        )
        expected_rows = [
            row for row in np.argsort(-scores, kind="stable")[:7] if scores[row]
        ]
        assert sorted(search_top_k(root, dimensions, query, 7, 1).rows) == sorted(
            expected_rows
        )


def test_search_prunes_unrelated_topics_and_later_duplicates():
    rng = np.random.default_rng(2)
    topic_vectors = np.kron(np.eye(8, dtype=int), np.full((64, 5), 900)) + rng.integers(
        1, 100, (512, 40)
    )
    query = np.r_[np.full(5, 1000), np.zeros(35, int)]
    assert (
        search_top_k(
            build_tree_from_dense(rng.permutation(topic_vectors), 8),
            np.arange(5),
            query,
            5,
            1,
        ).scored
        <= 128
    )
    duplicates_result = search_top_k(
        build_tree_from_dense(np.ones((512, 40), int), 8), np.arange(5), query, 5, 1
    )
    assert (sorted(duplicates_result.rows), duplicates_result.scored) == (
        [0, 1, 2, 3, 4],
        8,
    )

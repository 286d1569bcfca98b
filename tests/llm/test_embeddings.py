"""Test embedding near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pytest

from clipshelf.llm import hnsw, vector_links
from clipshelf.llm.embeddings import dedup_embeddings
from tests.helpers import make_df
from tests.llm.corpus import (
    reference_connected_components,
    collect_checked_rows,
    with_conflicting_columns,
)


def run_embedding_dedup(spark, rows, **options) -> list[dict]:
    vectors_df = with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>, label int", rows)
    )
    return collect_checked_rows(
        dedup_embeddings(vectors_df, **options).orderBy("vec_id")
    )


def make_clustered_vectors() -> tuple[list[tuple], np.ndarray]:
    """Return rows and their adjacency matrix: random vectors, near-threshold pairs and a cluster with a third of the rows."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(1200, 32))
    perturbed = base_vectors[:400] + rng.normal(size=(400, 32)) * rng.uniform(
        0.1, 0.25, (400, 1)
    )
    vectors = np.vstack(
        [
            base_vectors,
            perturbed,
            base_vectors[:20],
            base_vectors[0] + rng.normal(size=(800, 32)) * 0.11,
        ]
    )
    labels = np.concatenate(
        [np.arange(1200) % 2, np.arange(420) % 2, np.zeros(800, int)]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    return list(zip(range(len(labels)), vectors.tolist(), labels.tolist())), adjacency


def test_recall_audit_widens_narrow_beam_until_target_is_met(spark):
    rows, adjacency = make_clustered_vectors()
    actual = run_embedding_dedup(spark, rows, beam=1, shard_size=700)
    counts, components = (
        np.array([row[name] for row in actual]) for name in ("n_links", "component_id")
    )
    expected = adjacency.sum(axis=1)
    assert (counts <= expected).all() and counts.sum() >= 0.97 * expected.sum()
    assert counts[expected == 1].mean() >= 0.95
    assert (
        max(row["beam"] for row in actual) > 1
        and min(row["audit_recall"] for row in actual) >= 0.99
    )

    true_components = np.array(
        list(
            reference_connected_components(
                range(len(rows)), np.argwhere(adjacency).tolist()
            ).values()
        )
    )
    assert (true_components[components] == true_components).all() and (
        components == true_components
    ).mean() >= 0.99
    assert ((counts > 0) == (np.bincount(components)[components] > 1)).all()
    assert [row["kept"] for row in actual] == (
        components == np.arange(len(rows))
    ).tolist()


def test_search_is_exact_when_beam_covers_entire_shard(spark):
    rows, adjacency = make_clustered_vectors()
    assert [
        row["n_links"]
        for row in run_embedding_dedup(spark, rows, beam=1000, shard_size=400)
    ] == adjacency.sum(axis=1).tolist()


@pytest.mark.parametrize("shards", [8, 11])
def test_each_shard_pair_is_compared_exactly_once(spark, shards):
    rows = [(vec_id, [1000.0, float(vec_id)], 1) for vec_id in range(6 * shards)]
    actual = run_embedding_dedup(spark, rows, shard_size=6)
    assert [(row["n_links"], row["component_id"]) for row in actual] == [
        (len(rows) - 1, 0)
    ] * len(rows)


def test_high_dimensional_vectors_link_across_blocks_and_shards(spark):
    rng = np.random.default_rng(2)
    vectors = (
        np.repeat(rng.normal(size=(100, 2048)), 3, axis=0)
        + rng.normal(size=(300, 2048)) * 0.1
    )
    actual = run_embedding_dedup(
        spark,
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())],
        shard_size=150,
    )
    assert [(row["n_links"], row["component_id"]) for row in actual] == [
        (2, vec_id // 3 * 3) for vec_id in range(300)
    ]


def test_one_dimensional_vectors_link_by_sign(spark):
    actual = run_embedding_dedup(
        spark,
        [(1, [2.0], 1), (2, [-1.0], 1), (3, [5.0], 1), (4, [-7.0], 1)],
        threshold=1.0,
        beam=1,
    )
    assert [(row["n_links"], row["component_id"]) for row in actual] == [
        (1, 1),
        (1, 2),
        (1, 1),
        (1, 2),
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (None, [1.0, 0.0], 1),
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
    ]
    rows += [(33, [1.0, 0.0, 0.0], 1), (1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1)]
    rows += [(2, [1e300, 1e299], 1), (3, [1e-300, 0.0], 1)]
    actual = [
        (row["n_links"], row["component_id"], row["kept"])
        for row in run_embedding_dedup(spark, rows, shard_size=1)
    ]
    assert actual[:5] == [
        (0, None, True),
        (3, 1, True),
        (3, 1, True),
        (3, 1, False),
        (3, 1, False),
    ]
    assert actual[5:] == [
        (0, vec_id, True) for vec_id in (*range(10, 22), 30, 31, 32, 33)
    ]


def test_handles_empty_table(spark):
    assert run_embedding_dedup(spark, []) == []


def test_hnsw_search_finds_nearest_neighbours():
    vectors = np.random.default_rng(1).normal(size=(2200, 16)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    indexed, queries = vectors[:2000], vectors[2000:]
    layers = hnsw.build_graph(indexed)
    assert [len(layer) for layer in layers] == [2000, 125, 8]
    _, nodes = hnsw.search(layers, indexed, queries, 32)
    assert (nodes[:, 0] == (queries @ indexed.T).argmax(axis=1)).mean() >= 0.98
    assert all(len(set(beam)) == 32 for beam in nodes.tolist())


@pytest.fixture(scope="module")
def unlinked() -> vector_links.Shard:
    """Return a shard in which no pair of vectors meets the similarity threshold."""
    return vector_links.build_shard(
        np.random.default_rng(3).normal(size=(3000, 64)), 0.98
    )


def test_beam_tuned_on_probes_finds_unseen_links_near_threshold(unlinked):
    probes = vector_links.generate_boundary_probes(unlinked)
    assert (probes.vectors @ unlinked.units.T).max(axis=1) == pytest.approx(
        0.98005, abs=5e-5
    )
    beam_width, recall = vector_links.tune_beam_width(unlinked, probes, 1, 0.99)
    assert 1 < beam_width <= 64 and recall >= 0.99

    perturbed = (
        unlinked.vectors + np.random.default_rng(4).normal(size=(3000, 64)) * 0.19
    )
    expected = (
        vector_links.normalize_vectors(perturbed) @ unlinked.units.T >= 0.98
    ).sum()
    tiles = vector_links.find_links(
        unlinked, vector_links.Queries(perturbed, np.full(3000, 3000)), beam_width
    )
    assert (
        expected > 1000
        and 0.98 * expected <= sum(tile.links.sum() for tile in tiles) <= expected
    )


def test_excludes_self_links(unlinked):
    self_queries = vector_links.Queries(unlinked.vectors, np.arange(3000))
    assert not any(
        tile.links.any() for tile in vector_links.find_links(unlinked, self_queries, 16)
    )


def test_beam_width_falls_back_to_shard_size_when_graph_has_no_edges(unlinked):
    edgeless_shard = unlinked._replace(
        layers=[np.full_like(layer, -1) for layer in unlinked.layers]
    )
    assert vector_links.tune_beam_width(
        edgeless_shard, vector_links.generate_boundary_probes(edgeless_shard), 16, 0.99
    ) == (3000, 1.0)


def test_counts_all_links_in_cluster_larger_than_one_tile():
    cluster = np.ones(16) + np.random.default_rng(5).normal(size=(2500, 16)) * 0.02
    shard = vector_links.build_shard(cluster, 0.98)
    copies = np.arange(2500) % 3 + 1
    accumulator = vector_links.LinkAccumulator(copies)
    self_queries = vector_links.Queries(cluster, np.arange(2500))
    n_links, neighbours = accumulator.add(
        vector_links.find_links(shard, self_queries, 4), copies
    )
    assert (n_links + accumulator.n_links == copies.sum() - copies).all()
    assert neighbours[0] == -1 and not accumulator.roots[neighbours[1:]].any()

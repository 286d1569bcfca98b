"""Find similarity links between query vectors and one shard: HNSW search, exact verification and recall tuning.

Links are yielded in tiles of bounded size, so a cluster of near-duplicates that fills a shard needs no more memory
than any other input.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from clipshelf.llm.arrays import union_sets
from clipshelf.llm.hnsw import BATCH_SIZE, build_graph, search

_TILE_CELLS = 1 << 19
_BEAM_CELLS = 1 << 16
_NUM_PROBES = 512
# Above this beam width, graph search costs more than a brute-force scan of the shard.
_MAX_BEAM_WIDTH = 256


class Shard(NamedTuple):
    """A shard's vectors and HNSW graph. ``pockets`` labels the components connected by edges that meet the threshold."""

    vectors: np.ndarray
    units: np.ndarray
    layers: list[np.ndarray]
    pockets: np.ndarray
    threshold: float


class Queries(NamedTuple):
    """Query vectors, each matched only against node ids below its limit. A shard node's limit is its own id."""

    vectors: np.ndarray
    limits: np.ndarray


class Tile(NamedTuple):
    """A block of the boolean link matrix, with ``queries`` as rows and ``nodes`` as columns."""

    queries: np.ndarray
    nodes: np.ndarray
    links: np.ndarray


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length and cast them to float32, the format the graph uses."""
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def build_shard(vectors: np.ndarray, threshold: float) -> Shard:
    """Build a shard's index. The vectors must be in random order."""
    unit_vectors = normalize_vectors(vectors)
    layers = build_graph(unit_vectors)
    components = np.arange(len(vectors))
    for neighbours in layers[0].T:
        linked = np.flatnonzero(
            (neighbours >= 0)
            & (
                np.einsum("ij,ij->i", unit_vectors, unit_vectors[neighbours])
                >= threshold
            )
        )
        union_sets(components, linked, neighbours[linked])
    return Shard(vectors, unit_vectors, layers, components, threshold)


def _verify_candidates(
    shard: Shard, queries: Queries, query_ids: np.ndarray, candidates: np.ndarray
) -> Iterator[Tile]:
    """Yield the links between the given queries and candidate nodes, using double-precision cosine similarity."""
    query_vectors = queries.vectors[query_ids]
    query_norms = np.linalg.norm(query_vectors, axis=1)
    tile_width = max(_TILE_CELLS // max(query_vectors.shape), 1)
    candidates = candidates[candidates < queries.limits[query_ids].max(initial=0)]
    for start in range(0, len(candidates), tile_width):
        nodes = candidates[start : start + tile_width]
        node_vectors = shard.vectors[nodes]
        cosines = query_vectors @ node_vectors.T
        cosines /= np.outer(query_norms, np.linalg.norm(node_vectors, axis=1))
        yield Tile(
            query_ids,
            nodes,
            (cosines >= shard.threshold) & (nodes < queries.limits[query_ids, None]),
        )


def _search_batch(
    shard: Shard, queries: Queries, batch: np.ndarray, beam_width: int
) -> Iterator[Tile]:
    """Yield the links found by graph search for a batch of queries.

    A cluster of near-duplicates may be larger than any beam, so each node found within twice the threshold angle
    adds its whole connected component to the candidates.
    """
    scores, nodes = search(
        shard.layers, shard.units, normalize_vectors(queries.vectors[batch]), beam_width
    )
    query_idx, beam_idx = np.nonzero(scores >= 2 * shard.threshold**2 - 1 - 1e-4)
    matched_queries, row = np.unique(query_idx, return_inverse=True)
    components, column = np.unique(
        shard.pockets[nodes[query_idx, beam_idx]], return_inverse=True
    )
    is_reached = np.zeros((len(matched_queries), len(components)), bool)
    is_reached[row, column] = True
    for tile in _verify_candidates(
        shard,
        queries,
        batch[matched_queries],
        np.flatnonzero(np.isin(shard.pockets, components)),
    ):
        is_candidate = is_reached.take(
            np.searchsorted(components, shard.pockets[tile.nodes]), axis=1
        )
        yield tile._replace(links=tile.links & is_candidate)


def find_links(shard: Shard, queries: Queries, beam_width: int) -> Iterator[Tile]:
    """Yield each verified link once. A beam at least as wide as the shard runs an exact brute-force search."""
    num_nodes = len(shard.vectors)
    num_queries = len(queries.vectors)
    batch_size = (
        BATCH_SIZE
        if beam_width >= num_nodes
        else max(min(BATCH_SIZE, _BEAM_CELLS // beam_width), 1)
    )
    for batch in np.split(
        np.arange(num_queries), range(batch_size, num_queries, batch_size)
    ):
        if beam_width >= num_nodes:
            yield from _verify_candidates(shard, queries, batch, np.arange(num_nodes))
        else:
            yield from _search_batch(shard, queries, batch, beam_width)


def _count_links(tiles: Iterable[Tile], num_queries: int) -> np.ndarray:
    counts = np.zeros(num_queries, np.int64)
    for tile in tiles:
        counts[tile.queries] += tile.links.sum(axis=1)
    return counts


def generate_boundary_probes(shard: Shard) -> Queries:
    """Generate worst-case queries that still have a link, by randomly rotating nodes just under the threshold angle."""
    num_nodes = len(shard.vectors)
    centres = shard.vectors[
        np.linspace(0, num_nodes - 1, min(num_nodes, _NUM_PROBES), dtype=int)
    ]
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    orthogonal = np.random.default_rng(num_nodes).normal(size=centres.shape)
    orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-9)
    angle = 0.999 * np.arccos(shard.threshold)
    return Queries(
        np.cos(angle) * centres + np.sin(angle) * orthogonal,
        np.full(len(centres), num_nodes),
    )


def tune_beam_width(
    shard: Shard, sample: Queries, beam_width: int, target_recall: float
) -> tuple[int, float]:
    """Double the beam width until micro- and macro-averaged recall meet the target. Return the width and its recall.

    Queries with no links are ignored. Beyond ``_MAX_BEAM_WIDTH`` it falls back to brute force, so the target is always met.
    """
    num_nodes = len(shard.vectors)
    expected = _count_links(find_links(shard, sample, num_nodes), len(sample.vectors))
    sample, expected = (
        Queries(*(field[expected > 0] for field in sample)),
        expected[expected > 0],
    )
    while len(expected) and beam_width < num_nodes:
        found = _count_links(find_links(shard, sample, beam_width), len(expected))
        recall = min(found.sum() / expected.sum(), (found / expected).mean())
        if recall >= target_recall:
            return beam_width, float(recall)
        beam_width = 2 * beam_width if beam_width < _MAX_BEAM_WIDTH else num_nodes
    return beam_width, 1.0


class LinkAccumulator:
    """Accumulates link counts and union-find ``roots`` for a shard's nodes.

    Each vector represents ``copies`` duplicates, so each endpoint counts a link once per copy of the other endpoint.
    """

    def __init__(self, copies: np.ndarray) -> None:
        self.copies = copies
        self.n_links = np.zeros(len(copies), np.int64)
        self.roots = np.arange(len(copies))

    def add(
        self, tiles: Iterable[Tile], copies: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Add links for queries with the given ``copies``. Return each query's link count and one linked node, or -1."""
        n_links = np.zeros(len(copies), np.int64)
        first_matches = np.full(len(copies), -1)
        for queries, nodes, links in tiles:
            weights = links.astype(np.float64)
            n_links[queries] += (weights @ self.copies[nodes]).astype(np.int64)
            self.n_links[nodes] += (copies[queries] @ weights).astype(np.int64)

            is_first_match = (first_matches[queries] < 0) & links.any(axis=1)
            first_matches[queries[is_first_match]] = nodes[
                links[is_first_match].argmax(axis=1)
            ]
            row, column = np.nonzero(
                links & (self.roots[first_matches[queries], None] != self.roots[nodes])
            )
            union_sets(self.roots, first_matches[queries[row]], nodes[column])
        return n_links, first_matches

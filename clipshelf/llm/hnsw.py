"""Hierarchical navigable small-world (HNSW) index over one shard's unit vectors (Malkov and Yashunin, 2018).

Insertion and search are vectorized over batches, so each step takes only a few array operations.
Vectors must be in random order: each layer holds the first 1/16 of the layer below, and node 0 is the entry point.
A layer is an adjacency table with one row per node, where -1 marks an empty slot.
"""

import numpy as np

DEGREE = 16
BATCH_SIZE = 512
_BUILD_BEAM_WIDTH = 40


def layer_sizes(num_nodes: int) -> list[int]:
    """Return the number of nodes in each layer, bottom layer first."""
    sizes = [num_nodes]
    while sizes[-1] > DEGREE:
        sizes.append(-(-sizes[-1] // DEGREE))
    return sizes


def _cosine_similarities(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each query to each node in its row, or -inf for empty slots."""
    return np.where(
        nodes >= 0,
        np.matmul(vectors.take(nodes, axis=0), queries[:, :, None])[:, :, 0],
        -np.inf,
    )


def _top_k(scores: np.ndarray, k: int, *aligned_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` scores per row in descending order, and the corresponding entries of ``aligned_arrays``."""
    flat_indices = (
        np.argsort(-scores, axis=1, kind="stable")[:, :k]
        + scores.shape[1] * np.arange(len(scores))[:, None]
    )
    return [values.take(flat_indices) for values in (scores, *aligned_arrays)]


def _search_layer(
    layer: np.ndarray,
    vectors: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Beam-search one layer, expanding each query's best unexpanded node until none remain. Return scores and nodes.

    The minimum score in a beam never decreases, so an evicted node cannot re-enter it. The beam therefore doubles
    as the visited set, and memory use is independent of the graph size.
    """
    nodes = np.pad(
        entry_points[:, :beam_width],
        ((0, 0), (0, max(beam_width - entry_points.shape[1], 0))),
        constant_values=-1,
    )
    scores, nodes = _top_k(
        _cosine_similarities(vectors, queries, nodes), beam_width, nodes
    )
    is_unexpanded = nodes >= 0
    active = np.arange(len(queries))
    while len(active := active[is_unexpanded[active].any(axis=1)]):
        best_slot = is_unexpanded[active].argmax(axis=1)
        is_unexpanded[active, best_slot] = False
        neighbours = layer[nodes[active, best_slot]]
        neighbour_scores = _cosine_similarities(vectors, queries[active], neighbours)
        is_accepted = neighbour_scores > scores[active, -1:]
        row, column = np.nonzero(is_accepted)
        is_accepted[row, column] = (
            nodes[active[row]] != neighbours[row, column, None]
        ).all(axis=1)

        has_updates = is_accepted.any(axis=1)
        updated = active[has_updates]
        is_accepted = is_accepted[has_updates]
        scores[updated], nodes[updated], is_unexpanded[updated] = _top_k(
            np.hstack(
                [
                    scores[updated],
                    np.where(is_accepted, neighbour_scores[has_updates], -np.inf),
                ]
            ),
            beam_width,
            np.hstack(
                [nodes[updated], np.where(is_accepted, neighbours[has_updates], -1)]
            ),
            np.hstack([is_unexpanded[updated], is_accepted]),
        )
    return scores, nodes


def _select_diverse_neighbours(
    vectors: np.ndarray, base_nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select the ``k`` nearest candidates, ranking last any that are as close to a selected one as to the base node.

    This heuristic preserves edges that lead out of a cluster of near duplicates.
    """
    scores, candidates = _top_k(
        _cosine_similarities(vectors, vectors[base_nodes], candidates),
        candidates.shape[1],
        candidates,
    )
    candidate_vectors = vectors[candidates]
    dominates = (
        np.matmul(candidate_vectors, candidate_vectors.transpose(0, 2, 1))
        >= scores[:, None, :]
    )
    is_dominated = candidates < 0
    for rank in range(candidates.shape[1] - 1):
        is_dominated[:, rank + 1 :] |= (
            dominates[:, rank, rank + 1 :] & ~is_dominated[:, rank, None]
        )
    return _top_k(-is_dominated.astype(np.int8), k, candidates)[1]


def _connect_nodes(
    layer: np.ndarray,
    vectors: np.ndarray,
    new_nodes: np.ndarray,
    candidates: np.ndarray,
) -> None:
    """Connect new nodes to their best neighbours among ``candidates`` and their own batch, then add reverse edges."""
    batch_scores = vectors[new_nodes] @ vectors[new_nodes].T
    np.fill_diagonal(batch_scores, -np.inf)
    batch_neighbours = new_nodes[
        np.argsort(-batch_scores, axis=1)[:, : min(DEGREE, len(new_nodes) - 1)]
    ]
    selected = _select_diverse_neighbours(
        vectors, new_nodes, np.hstack([candidates, batch_neighbours]), DEGREE
    )
    layer[new_nodes, :DEGREE] = selected

    sources = np.repeat(new_nodes, DEGREE)
    targets = selected.ravel()
    needs_reverse_edge = (targets >= 0) & (layer[targets] != sources[:, None]).all(
        axis=1
    )
    sources = sources[needs_reverse_edge]
    targets = targets[needs_reverse_edge]
    while len(targets):
        nodes, first_indices = np.unique(targets, return_index=True)
        is_full = layer[nodes, -1] >= 0
        layer[nodes[~is_full], (layer[nodes[~is_full]] < 0).argmax(axis=1)] = sources[
            first_indices[~is_full]
        ]
        for start in range(0, is_full.sum(), BATCH_SIZE):
            full_nodes = nodes[is_full][start : start + BATCH_SIZE]
            incoming = sources[first_indices[is_full]][start : start + BATCH_SIZE]
            layer[full_nodes] = _select_diverse_neighbours(
                vectors,
                full_nodes,
                np.column_stack([layer[full_nodes], incoming]),
                layer.shape[1],
            )
        sources = np.delete(sources, first_indices)
        targets = np.delete(targets, first_indices)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the layers, bottom layer first. Batch sizes double up to ``BATCH_SIZE``, never exceeding the graph size."""
    layers = [
        np.full((size, 2 * DEGREE), -1, np.int32) for size in layer_sizes(len(vectors))
    ]
    num_inserted = 1
    while num_inserted < len(vectors):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, BATCH_SIZE), len(vectors)),
        )
        candidates = np.zeros((len(new_nodes), 1), np.int32)
        for layer in reversed(layers):
            in_layer = new_nodes < len(layer)
            _, candidates = _search_layer(
                layer,
                vectors,
                vectors[new_nodes],
                candidates,
                _BUILD_BEAM_WIDTH if in_layer.any() else 1,
            )
            if in_layer.any():
                _connect_nodes(
                    layer, vectors, new_nodes[in_layer], candidates[in_layer]
                )
        num_inserted += len(new_nodes)
    return layers


def search(
    layers: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cosine similarities and nodes of each query's approximate nearest neighbours, best first."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for layer in layers[:0:-1]:
        _, entry_points = _search_layer(layer, vectors, queries, entry_points, 1)
    return _search_layer(layers[0], vectors, queries, entry_points, beam_width)

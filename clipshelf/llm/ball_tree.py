"""A ball tree over one shard's sparse vectors, for exact maximum inner product search.

A vector's score is bounded by its node's centroid score plus the radius times the query norm (Ram and Gray,
"Maximum Inner-Product Search Using Cone Trees", 2012). Sparse queries tighten this bound in two ways: the norm
covers only dimensions present in the node, and the radius is capped by the node's extent along those dimensions.

Coordinates are non-negative integers. Centroids are rounded to integers before radii are computed, and radii are
stored squared, so the only inexact step is an integer square root, which never lowers the bound below a true score.
"""

import heapq
from math import isqrt
from typing import NamedTuple, Self

import numpy as np

from clipshelf.llm.arrays import lengths_to_offsets, segment_positions

_SPLIT_REFINEMENTS = 2


class SparseVectors(NamedTuple):
    """Non-empty sparse rows in CSR format. The entries of row ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    dimensions: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, rows: np.ndarray) -> Self:
        lengths = np.diff(self.bounds)[rows]
        indices = np.repeat(self.bounds[rows], lengths) + segment_positions(lengths)
        return SparseVectors(
            self.dimensions[indices], self.values[indices], lengths_to_offsets(lengths)
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return each row's inner product with a dense vector."""
        return np.add.reduceat(self.values * dense[self.dimensions], self.bounds[:-1])

    def combine(self, weights: np.ndarray, num_dims: int) -> np.ndarray:
        """Return the weighted sum of the rows as a dense vector."""
        return np.bincount(
            self.dimensions,
            self.values * np.repeat(weights, np.diff(self.bounds)),
            num_dims,
        )


class BallNode(NamedTuple):
    """A tree node over ``rows`` (sorted ascending). Internal nodes have two ``children``; leaves hold ``vectors``.

    For each of the ``dimensions`` present in the node, ``centroid`` holds the centroid's coordinate and
    ``squared_extents`` the square of the largest amount by which a row exceeds it.
    """

    rows: np.ndarray
    dimensions: np.ndarray
    centroid: np.ndarray
    squared_extents: np.ndarray
    squared_radius: int
    children: tuple
    vectors: SparseVectors | None

    def ceiling(self, dimensions: np.ndarray, weights: np.ndarray) -> int:
        """Return an upper bound on the score of any row in this node for a sparse query."""
        positions = self.dimensions.searchsorted(dimensions)
        is_present = self.dimensions.take(positions, mode="clip") == dimensions
        positions = positions[is_present]
        weights = weights[is_present]
        squared_radius = min(
            self.squared_radius, int(self.squared_extents[positions].sum())
        )
        return int(weights @ self.centroid[positions]) + isqrt(
            squared_radius * int(weights @ weights)
        )


class TopKResult(NamedTuple):
    """The top ``rows`` for a query, their ``scores``, and the number of rows ``scored`` during the search."""

    rows: np.ndarray
    scores: np.ndarray
    scored: int


def _split_at_median(
    vectors: SparseVectors, farthest_row: int, num_dims: int
) -> list[np.ndarray]:
    """Split rows at the median of their principal component, estimated by power iteration from the farthest row."""
    projections = (np.arange(len(vectors.bounds) - 1) == farthest_row).astype(float)
    for _ in range(1 + _SPLIT_REFINEMENTS):
        projections = vectors.dot(
            vectors.combine(projections - projections.mean(), num_dims)
        )
    return [
        np.sort(half)
        for half in np.array_split(np.argsort(projections, kind="stable"), 2)
    ]


def build_tree(
    vectors: SparseVectors,
    num_dims: int,
    leaf_size: int,
    rows: np.ndarray | None = None,
) -> BallNode:
    """Build a ball tree over one or more vectors. Its depth is logarithmic even if all vectors are identical."""
    rows = np.arange(len(vectors.bounds) - 1) if rows is None else rows
    centroid = (
        np.bincount(vectors.dimensions, vectors.values, num_dims) // len(rows)
    ).astype(np.int64)
    max_values = np.full(num_dims, -1)
    np.maximum.at(max_values, vectors.dimensions, vectors.values)
    active_dims = np.flatnonzero(max_values >= 0)
    distance_terms = vectors.values * (
        vectors.values - 2 * centroid[vectors.dimensions]
    )
    squared_distances = (
        np.add.reduceat(distance_terms, vectors.bounds[:-1]) + centroid @ centroid
    )
    fields = (
        rows,
        active_dims,
        centroid[active_dims],
        (max_values - centroid)[active_dims] ** 2,
        int(squared_distances.max()),
    )
    if len(rows) <= leaf_size:
        return BallNode(*fields, (), vectors)
    halves = _split_at_median(vectors, squared_distances.argmax(), num_dims)
    return BallNode(
        *fields,
        tuple(
            build_tree(vectors.take(half), num_dims, leaf_size, rows[half])
            for half in halves
        ),
        None
    )


def search_top_k(
    root: BallNode, dimensions: np.ndarray, query: np.ndarray, k: int, min_score: int
) -> TopKResult:
    """Return the top ``k`` rows that score at least ``min_score``, breaking ties by lowest row index.

    ``query`` is dense, and zero outside ``dimensions``. Nodes are visited best-first, by descending upper bound.
    """
    weights = query[dimensions]

    def make_heap_entry(node: BallNode) -> tuple[int, int, BallNode]:
        return -node.ceiling(dimensions, weights), int(node.rows[0]), node

    # Min-heap of (score, negated row), so the worst match is first. Sentinels lose ties against any real row.
    top_k = [(min_score, -len(root.rows))] * min(k, len(root.rows))
    frontier, num_scored = [make_heap_entry(root)], 0
    while frontier:
        negated_bound, first_row, node = heapq.heappop(frontier)
        if (-negated_bound, -first_row) < top_k[0]:
            break
        for child in node.children:
            heapq.heappush(frontier, make_heap_entry(child))
        if node.vectors is not None:
            scores = node.vectors.dot(query)
            num_scored += len(scores)
            is_candidate = scores >= top_k[0][0]
            for match in zip(
                scores[is_candidate].tolist(), (-node.rows[is_candidate]).tolist()
            ):
                heapq.heappushpop(top_k, match)
    scores, negated_rows = np.array(top_k, np.int64).T
    is_valid = -negated_rows < len(root.rows)
    return TopKResult(-negated_rows[is_valid], scores[is_valid], num_scored)

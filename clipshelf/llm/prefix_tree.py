"""Set similarity join within a single task, using a prefix tree.

Sets are stored with their most frequent tokens first, so near-duplicates share a long path and a probe's overlap
with that path is computed only once. Probes traverse the tree in batches. A probe is pruned as soon as its current
overlap, plus the most that its remaining tokens and the subtree's longest suffix could add, falls below the threshold.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from clipshelf.llm.arrays import lengths_to_offsets

# Maximum number of cells in the token-by-probe membership matrix.
_TABLE_CELLS = 1 << 22


class PrefixTreeNode(NamedTuple):
    """A path-compressed node whose ``run`` holds the next tokens shared by all ``members`` of its subtree."""

    run: np.ndarray
    members: np.ndarray
    longest_rest: int
    smallest_size: int
    children: list


class Links(NamedTuple):
    """A ``stored`` set, the ``probes`` that match it, and the ``rarest`` token that each shares with it."""

    stored: int
    probes: np.ndarray
    rarest: np.ndarray


def _encode_paths(
    tokens: np.ndarray, bounds: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each set as ascending token ids, most frequent first, and the id-to-token array. Drops unshared tokens."""
    negated_tokens, inverse, counts = np.unique(
        -tokens, return_inverse=True, return_counts=True
    )
    token_ids = np.cumsum(counts > 1)
    is_shared = counts[inverse] > 1
    paths = np.split(
        token_ids[inverse[is_shared]] - 1, lengths_to_offsets(is_shared)[bounds[1:-1]]
    )
    return [path[::-1] for path in paths], -negated_tokens[counts > 1]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length


def build_tree(
    paths: Sequence[np.ndarray], sizes: np.ndarray, stored: np.ndarray
) -> PrefixTreeNode:
    """Build a path-compressed prefix tree of the stored sets. Sorting the paths makes every subtree a contiguous range."""
    members = np.array(
        sorted(stored, key=lambda member: paths[member].astype(">u4").tobytes())
    )
    lengths = np.array([len(paths[member]) for member in members])
    lcp = np.array(
        [
            _common_prefix_length(paths[left], paths[right])
            for left, right in pairwise(members)
        ],
        int,
    )

    top_level: list[PrefixTreeNode] = []
    stack = [(top_level, 0, len(members), 0)]
    while stack:
        siblings, low, high, depth = stack.pop()
        node_members = members[low:high]
        node_lcp = lcp[low : high - 1]
        split_depth = node_lcp.min(initial=lengths[low])
        node = PrefixTreeNode(
            paths[node_members[0]][depth:split_depth],
            node_members,
            lengths[low:high].max() - depth,
            sizes[node_members].min(),
            [],
        )
        siblings.append(node)
        if len(node_members) > 1:
            child_bounds = [
                low,
                *(low + 1 + np.flatnonzero(node_lcp == split_depth)),
                high,
            ]
            stack += [
                (node.children, start, end, split_depth)
                for start, end in pairwise(child_bounds)
            ]
    return top_level[0]


def _traverse(
    tree: PrefixTreeNode,
    membership: np.ndarray,
    probes: np.ndarray,
    sizes: np.ndarray,
    roots: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each stored set that has matches, along with the matching probes as column indices of ``membership``."""
    suffix_counts = np.cumsum(membership[::-1], axis=0, dtype=np.int32)[::-1]
    size_factor = threshold.numerator
    overlap_factor = threshold.numerator + threshold.denominator

    def meets_threshold(
        overlap: np.ndarray, active: np.ndarray, size: int
    ) -> np.ndarray:
        return overlap * overlap_factor >= (sizes[probes[active]] + size) * size_factor

    stack = [(tree, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
    while stack:
        node, active, overlap = stack.pop()
        remaining = (
            suffix_counts[node.run[0], active] if len(node.run) else node.longest_rest
        )
        is_candidate = meets_threshold(
            overlap + np.minimum(remaining, node.longest_rest),
            active,
            node.smallest_size,
        )
        member_roots = roots[node.members]
        if (member_roots == member_roots[0]).all():
            is_candidate &= roots[probes[active]] != member_roots[0]
        if not is_candidate.any():
            continue
        active = active[is_candidate]
        overlap = overlap[is_candidate] + membership[node.run][:, active].sum(axis=0)
        if node.children:
            stack += [(child, active, overlap) for child in node.children]
        elif len(
            matched := active[meets_threshold(overlap, active, node.smallest_size)]
        ):
            yield node.members[0], matched


def find_links(
    tokens: np.ndarray,
    bounds: np.ndarray,
    sizes: np.ndarray,
    stored: np.ndarray,
    probes: np.ndarray,
    roots: np.ndarray,
    threshold: Fraction,
) -> Iterator[Links]:
    """Yield matches between probe and stored sets with different ``roots`` and Jaccard similarity of at least ``threshold``.

    ``tokens`` concatenates each set's tokens in ascending order. ``sizes`` also counts tokens dropped as unshared.
    If the caller unions ``roots`` as matches are yielded, subtrees already in a probe's component are skipped.
    """
    if not len(stored) or not len(probes):
        return
    paths, vocabulary = _encode_paths(tokens, bounds)
    tree = build_tree(paths, sizes, stored)
    prefix_lengths = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )
    batch_size = _TABLE_CELLS // (len(vocabulary) + 1) + 1
    for start in range(0, len(probes), batch_size):
        batch = probes[start : start + batch_size]
        membership = np.zeros((len(vocabulary), len(batch)), bool)
        for column, probe in enumerate(batch):
            membership[paths[probe], column] = True
        for member, matched in _traverse(
            tree, membership, batch, sizes, roots, threshold
        ):
            prefix = paths[member][::-1][: prefix_lengths[member]]
            yield Links(
                member,
                batch[matched],
                vocabulary[prefix[membership[prefix][:, matched].argmax(axis=0)]],
            )

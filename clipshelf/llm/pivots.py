"""Pivotal prefix index for words at edit distance 1: builds entries and joins a batch of posting lists within a task.

Bigrams are ordered by ascending frequency, and a word's *prefix* is its three rarest. Two non-overlapping prefix
bigrams are its *pivots*, and a single edit cannot change both. So for two words one edit apart, the one whose prefix
ends with the rarer bigram has a pivot in the other's prefix (Deng, Li and Feng, "A Pivotal Prefix Based Filtering
Algorithm for String Similarity Search", 2014).

The position filter is as tight as a single edit allows. The edit is either after the left pivot or before the right
one, so that pivot has the same offset from its end of both words, and the characters in between match. Each posting
list is therefore keyed by a length, a bigram and the characters between it and one end; the rest of the word is its
unmatched span.

There are few distinct bigrams, so posting lists still grow with the vocabulary. An oversized list is never joined
directly. It is split recursively on each half of the unmatched span, one of which the edit leaves unchanged, until
its pair count is small relative to its size.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipshelf.llm.arrays import (
    lengths_to_offsets,
    hash_spans,
    mix64,
    segment_positions,
    to_bytes,
)

BIGRAM_BUCKETS = 1 << 16

_CODE_POINT_BITS = 21
_PREFIX_GRAMS = 3
_PAIRS_PER_ENTRY = 2
_COMPARISON_BATCH_SIZE = 1 << 20


class Words(NamedTuple):
    """A batch of words stored as one flat array of code points."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        codes = np.frombuffer(
            to_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        return cls(codes, lengths_to_offsets(lengths)[:-1], lengths)

    def hash_stretches(
        self, rows: np.ndarray, start: np.ndarray | int, end: np.ndarray
    ) -> np.ndarray:
        return hash_spans(
            self.codes.view(np.uint8),
            4 * (self.starts[rows] + start),
            4 * (self.starts[rows] + end),
        )

    def bigrams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return every bigram of every word packed into an integer, and its bucket in the frequency table."""
        positions = np.repeat(self.starts, self.lengths - 1) + segment_positions(
            self.lengths - 1
        )
        grams = (
            self.codes[positions].astype(np.int64) << _CODE_POINT_BITS
            | self.codes[positions + 1]
        )
        return grams, (mix64(grams) % BIGRAM_BUCKETS).astype(np.int64)


class IndexEntries(NamedTuple):
    """Inverted index entries, where ``key`` identifies the posting list and ``row`` the word.

    A list's prefix entries are for words of its ``length``. All words in a list share their first ``head`` and last
    ``tail`` characters. A pivot entry only matches words whose first mismatch with it is before ``limit``, so each
    pair is found in exactly one list. Prefix entries have a limit of 0.
    """

    row: np.ndarray
    key: np.ndarray
    length: np.ndarray
    head: np.ndarray
    tail: np.ndarray
    limit: np.ndarray

    def take(self, selector: np.ndarray) -> Self:
        return IndexEntries(*(column[selector] for column in self))


def _concat_entries(parts: list[IndexEntries]) -> IndexEntries:
    return IndexEntries(*map(np.concatenate, zip(*parts)))


def _refine_key(key: np.ndarray, span_hash: np.ndarray, side: int) -> np.ndarray:
    return (mix64(key + side) ^ span_hash).view(np.int64)


class Prefixes(NamedTuple):
    """The three rarest bigrams of each word, one per column, padded by repeating the last if there are fewer.

    ``heads`` counts the characters up to the end of a bigram's first occurrence, and ``tails`` those from the start of
    its last, since other occurrences are never needed as pivots. ``levels`` holds the sort keys of the global bigram order.
    """

    levels: np.ndarray
    weights: np.ndarray
    heads: np.ndarray
    tails: np.ndarray


def compute_prefixes(words: Words, frequencies: np.ndarray) -> Prefixes:
    """Compute each word's prefix from the per-bucket bigram counts. Words must have at least four characters."""
    grams, buckets = words.bigrams()
    sort_keys = (
        np.argsort(np.argsort(frequencies, kind="stable"))[buckets]
        << 2 * _CODE_POINT_BITS
        | grams
    )
    rows = np.repeat(np.arange(len(words.lengths)), words.lengths - 1)
    order = np.lexsort([sort_keys, rows])
    run_starts = np.flatnonzero(
        np.diff(sort_keys[order], prepend=-1) | np.diff(rows, prepend=-1)
    )
    run_ends = np.append(run_starts[1:], len(order)) - 1
    bounds = np.searchsorted(rows[run_starts], np.arange(len(words.lengths) + 1))[
        :, None
    ]
    rarest = np.minimum(bounds[:-1] + np.arange(_PREFIX_GRAMS), bounds[1:] - 1)
    first = order[run_starts[rarest]]
    last = order[run_ends[rarest]]
    positions = segment_positions(words.lengths - 1)
    return Prefixes(
        sort_keys[first],
        frequencies[buckets[first]],
        positions[first] + 2,
        words.lengths[:, None] - positions[last],
    )


def select_pivots(
    prefixes: Prefixes, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices of each word's left and right pivots: the disjoint bigrams with the lowest total weight.

    Uses two-step dynamic programming: the best pair ending at a bigram extends the best single pivot before it.
    """
    is_before = (
        prefixes.heads[:, None, :] + prefixes.tails[:, :, None]
        <= lengths[:, None, None]
    )
    left_weights = np.where(is_before, prefixes.weights[:, None, :], np.inf)
    right = (left_weights.min(axis=2) + prefixes.weights).argmin(axis=1)
    return left_weights[np.arange(len(lengths)), right].argmin(axis=1), right


def build_index_entries(words: Words, prefixes: Prefixes) -> IndexEntries:
    """Build each word's two pivot entries per possible match length, and prefix entries from both ends at its own length."""
    rows = np.arange(len(words.lengths))
    lengths = words.lengths
    zeros = np.zeros_like(words.lengths)
    left, right = select_pivots(prefixes, lengths)
    parts = []
    for column, (head, tail) in enumerate(zip(prefixes.heads.T, prefixes.tails.T)):
        is_distinct = (prefixes.levels[:, column] != prefixes.levels[:, column - 1]) | (
            column == 0
        )
        from_left = IndexEntries(
            rows, words.hash_stretches(rows, 0, head), lengths, head, zeros, lengths + 1
        )
        from_right = IndexEntries(
            rows,
            words.hash_stretches(rows, lengths - tail, lengths),
            lengths,
            zeros,
            tail,
            prefixes.heads[rows, left],
        )
        for side, (entries, pivot_column) in enumerate(
            [(from_left, left), (from_right, right)]
        ):
            pivots = entries.take(pivot_column == column)
            groups = [
                pivots._replace(length=pivots.length + delta) for delta in (-1, 0, 1)
            ]
            groups.append(entries._replace(limit=zeros).take(is_distinct))
            parts += [
                group._replace(key=_refine_key(2 * group.length, group.key, side))
                for group in groups
            ]
    return _concat_entries(parts)


def split_entries(entries: IndexEntries, words: Words) -> IndexEntries:
    """Split each entry into one keyed on the left half of its unmatched span and one keyed on the right half."""
    row, key, length, head, tail, limit = entries
    middle = (length + head - tail) // 2
    word_length = words.lengths[row]
    left = entries._replace(
        key=_refine_key(key, words.hash_stretches(row, head, middle), 0), head=middle
    )
    right_key = _refine_key(
        key,
        words.hash_stretches(row, word_length - length + middle, word_length - tail),
        1,
    )
    right = entries._replace(
        key=right_key, tail=length - middle, limit=np.minimum(limit, middle)
    )
    return _concat_entries([left.take((limit == 0) | (limit > middle)), right])


def _find_edit_positions(
    words: Words, rows: np.ndarray, other_rows: np.ndarray
) -> np.ndarray:
    """Return each pair's first mismatch position, or -1 if its edit distance is not 1. Lengths must differ by at most 1."""
    min_lengths = np.minimum(words.lengths[rows], words.lengths[other_rows])
    offsets = lengths_to_offsets(min_lengths)[:-1]
    positions = segment_positions(min_lengths)

    def find_mismatches(*starts: np.ndarray) -> np.ndarray:
        return np.not_equal(
            *(
                words.codes[np.repeat(start, min_lengths) + positions]
                for start in starts
            )
        )

    left_mismatches = find_mismatches(words.starts[rows], words.starts[other_rows])
    right_mismatches = find_mismatches(
        *(
            words.starts[side] + words.lengths[side] - min_lengths
            for side in (rows, other_rows)
        )
    )
    first = np.minimum(
        np.minimum.reduceat(
            np.where(left_mismatches, positions, len(positions)), offsets
        ),
        min_lengths,
    )
    last = np.maximum.reduceat(np.where(right_mismatches, positions, -1), offsets)
    return np.where(
        np.where(
            words.lengths[rows] == words.lengths[other_rows],
            last == first,
            last < first,
        ),
        first,
        -1,
    )


def _iter_candidate_pairs(
    entries: IndexEntries, words: Words
) -> Iterator[tuple[IndexEntries, np.ndarray]]:
    """Yield bounded batches of pivot entries paired with the rows of prefix entries in the same posting list."""
    while len(entries.row):
        pivots, prefix_entries = entries.take(entries.limit > 0), entries.take(
            entries.limit == 0
        )
        pivots, prefix_entries = pivots.take(
            np.argsort(pivots.key)
        ), prefix_entries.take(np.argsort(prefix_entries.key))
        starts, ends = (
            np.searchsorted(prefix_entries.key, pivots.key, side)
            for side in ("left", "right")
        )
        match_counts = ends - starts
        pivot_counts = np.bincount(
            starts[match_counts > 0], minlength=len(prefix_entries.key) + 1
        )[starts]
        # With only one unmatched character left, every pair in the list is a match.
        is_splittable = pivots.length - pivots.head - pivots.tail > 1
        is_oversized = is_splittable & (
            pivot_counts * match_counts
            > _PAIRS_PER_ENTRY * (pivot_counts + match_counts)
        )

        joinable = np.flatnonzero(~is_oversized & (match_counts > 0))
        batch_ids = (
            np.cumsum(match_counts[joinable] * pivots.length[joinable])
            // _COMPARISON_BATCH_SIZE
        )
        for batch in np.split(joinable, np.flatnonzero(np.diff(batch_ids)) + 1):
            probes = np.repeat(batch, match_counts[batch])
            yield pivots.take(probes), prefix_entries.row[
                starts[probes] + segment_positions(match_counts[batch])
            ]

        list_starts, first_indices = np.unique(starts[is_oversized], return_index=True)
        list_sizes = match_counts[is_oversized][first_indices]
        oversized_prefix_entries = prefix_entries.take(
            np.repeat(list_starts, list_sizes) + segment_positions(list_sizes)
        )
        entries = split_entries(
            _concat_entries([pivots.take(is_oversized), oversized_prefix_entries]),
            words,
        )


def find_similar_pairs(
    entries: IndexEntries, words: Words, ranks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row pairs of words at edit distance 1 found in the given posting lists, which must be complete.

    ``ranks`` orders the words by the sort key of their last prefix bigram. The lower-ranked word supplies the pivots.
    """
    for pivots, other_rows in _iter_candidate_pairs(entries, words):
        is_candidate = (ranks[pivots.row] < ranks[other_rows]) & (
            pivots.length == words.lengths[other_rows]
        )
        if is_candidate.any():
            pivots = pivots.take(is_candidate)
            other_rows = other_rows[is_candidate]
            edit_positions = _find_edit_positions(words, pivots.row, other_rows)
            is_match = (pivots.head <= edit_positions) & (edit_positions < pivots.limit)
            yield pivots.row[is_match], other_rows[is_match]

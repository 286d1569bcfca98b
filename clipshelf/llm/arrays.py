"""NumPy helpers for executor-side processing: ragged arrays, tokenization of text batches, and hashing."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


class Spans(NamedTuple):
    """Byte ranges in a batch of texts. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element of a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each element of a ragged array within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find(keys: np.ndarray, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search the sorted keys; return the indices of the matching probes and of the keys they match."""
    positions = np.searchsorted(keys, probes)
    matches = (
        np.flatnonzero(keys.take(positions, mode="clip") == probes)
        if len(keys)
        else positions[:0]
    )
    return matches, positions[matches]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets of each pair in place (union-find). ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def iter_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``target_bytes`` each, without splitting any text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]


def to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of a contiguous array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_utf8_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return data & 0xC0 != 0x80


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in a byte mask. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over the full contents of each byte range, in 8-byte blocks."""
    blocks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_block_counts)
    offsets = 8 * (segment_positions(extra_block_counts) + 1)
    extra_blocks = (
        blocks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    np.add.at(hashes, span_ids, mix64(extra_blocks ^ mix64(offsets)))
    return mix64(hashes)

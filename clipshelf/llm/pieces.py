"""SentencePiece encoding and decoding, using unigram Viterbi search over a double-array trie.

Text is encoded as the piece sequence with the highest total log score (Kudo, "Subword Regularization", 2018).
No piece can span two bytes that are never adjacent in the vocabulary, so texts are split into independent segments
at those points. Each task deduplicates a batch's segments and searches them in a vectorised pass, with no shuffle.
"""

import os
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from clipshelf.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    segment_ids,
    segment_positions,
    iter_slices,
    is_utf8_start,
    to_bytes,
)
from clipshelf.llm.double_array import DoubleArrayTrie, build_trie, find_matches
from clipshelf.llm.frames import use_small_batches

SPACE_MARKER = "▁"
_DEFAULT_MODEL = "piece_bpe_32k.model"
_FALLBACK_PENALTY = 10.0
_LATTICE_BYTES = 1 << 17


class PieceModel(NamedTuple):
    """A compiled vocabulary for encoding and decoding. ``surfaces`` holds the bytes that each id decodes to."""

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    adjacent: np.ndarray
    surfaces: pa.Array


def build_piece_model(
    pieces: Sequence[str | int | None], log_scores: Sequence[float]
) -> PieceModel:
    """Build a model from pieces indexed by id: a string with space markers, a fallback byte, or None for a control id."""
    byte_ids = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if isinstance(piece, int)
    }
    if len(byte_ids) != 256:
        raise ValueError(
            "the vocabulary needs a fallback piece for each of the 256 bytes"
        )
    surfaces = [
        (
            bytes([piece])
            if isinstance(piece, int)
            else (piece or "").replace(SPACE_MARKER, " ").encode()
        )
        for piece in pieces
    ]
    surface_to_id = {
        surfaces[piece_id]: piece_id
        for piece_id, piece in enumerate(pieces)
        if isinstance(piece, str)
    }

    # An out-of-vocabulary character scores lower than any piece; the score is assigned to its UTF-8 lead byte.
    scores = np.array(log_scores, np.float64)
    fallback_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)
    is_lead_byte = is_utf8_start(np.arange(256))
    scores[fallback_ids] = is_lead_byte * (
        scores[list(surface_to_id.values())].min(initial=0) - _FALLBACK_PENALTY
    )

    adjacent = np.tile(~is_lead_byte, 256)
    adjacent[
        [
            first << 8 | second
            for surface in surface_to_id
            for first, second in pairwise(surface)
        ]
    ] = True
    return PieceModel(
        build_trie(surface_to_id),
        scores,
        fallback_ids,
        adjacent,
        pa.array(surfaces, pa.large_binary()),
    )


def load_model(path: str | None = None) -> PieceModel:
    """Load the vocabulary of a SentencePiece model with byte fallback, defaulting to the one in ``TOKENIZER_DIR``.

    BPE models store merge ranks rather than log probabilities. Their pieces are scored by applying Zipf's law to the
    ranks, so the ids match the original vocabulary but the segmentation may differ from BPE's.
    """
    processor = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_MODEL)
    )

    def get_piece(piece_id: int) -> str | int | None:
        if (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            return None
        return (
            int(processor.id_to_piece(piece_id)[1:-1], 16)
            if processor.is_byte(piece_id)
            else processor.id_to_piece(piece_id)
        )

    pieces = [get_piece(piece_id) for piece_id in range(len(processor))]
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(processor))]
    )
    if (scores == scores.round()).all():
        ranks = np.cumsum([isinstance(piece, str) for piece in pieces]).clip(1)
        scores = -np.log(ranks * np.sum(1 / np.unique(ranks)))
    return build_piece_model(pieces, scores)


def _build_lattice(
    model: PieceModel, data: np.ndarray, max_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and id of each edge: all matching pieces, plus byte fallbacks for unknown characters."""
    is_lead_byte = is_utf8_start(data)
    is_boundary = np.append(is_lead_byte, True)
    char_index = np.cumsum(is_boundary) - 1
    is_piece = np.zeros(char_index[-1], bool)
    edges = []
    for length, starts, ids in find_matches(
        model.trie, data, max_lengths * is_lead_byte
    ):
        edges.append((starts, starts + length, ids))
        if length <= 4:
            start_chars = char_index[starts]
            is_piece[start_chars[char_index[starts + length] == start_chars + 1]] = True
    fallback_starts = np.flatnonzero(~is_piece[char_index[:-1]])
    edges.append(
        (fallback_starts, fallback_starts + 1, model.byte_ids[data[fallback_starts]])
    )
    return tuple(np.concatenate(part) for part in zip(*edges))


def _viterbi(model: PieceModel, segments: pa.Array) -> pa.Array:
    """Return the highest-scoring id sequence for each segment, breaking ties by the longer final piece."""
    data, bounds = to_bytes(segments)
    lengths = np.diff(bounds)
    offsets = segment_positions(lengths)
    starts, ends, ids = _build_lattice(
        model, data, lengths[segment_ids(bounds)] - offsets
    )

    # Edges that start at the same offset within their segments have distinct ends, so they can be relaxed together.
    edge_offsets = offsets.astype(np.min_scalar_type(lengths.max(initial=0)))[starts]
    order = np.argsort(edge_offsets, kind="stable")
    starts = starts[order]
    ends = ends[order]
    ids = ids[order]
    edge_scores = model.scores[ids]
    best_scores = np.full(len(data) + 1, -np.inf)
    backpointers = np.zeros(len(data) + 1, np.int64)
    for low, high in pairwise(lengths_to_offsets(np.bincount(edge_offsets))):
        path_scores = edge_scores[low:high] + (
            best_scores[starts[low:high]] if low else 0
        )
        improved = np.flatnonzero(path_scores > best_scores[ends[low:high]])
        improved_ends = ends[low + improved]
        best_scores[improved_ends], backpointers[improved_ends] = (
            path_scores[improved],
            low + improved,
        )

    id_by_start = np.full(len(data), -1, np.int32)
    positions = bounds[1:]
    while len(positions):
        edges = backpointers[positions]
        positions = starts[edges]
        id_by_start[positions] = ids[edges]
        positions = positions[offsets[positions] > 0]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(id_by_start >= 0)[bounds], id_by_start[id_by_start >= 0]
    )


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    """Encode each text as token ids. A space is prepended so that the first word is tokenised like any other."""
    data, bounds = to_bytes(texts)
    is_non_empty = np.diff(bounds) > 0
    data = np.insert(data, bounds[:-1][is_non_empty], ord(" "))
    bounds = bounds + lengths_to_offsets(is_non_empty)

    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.adjacent.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[bounds] = True
    segment_bounds = np.flatnonzero(is_boundary)
    segments = from_bytes(data, segment_bounds).dictionary_encode()
    encoded_dictionary = pa.concat_arrays(
        [
            _viterbi(model, batch)
            for batch in iter_slices(segments.dictionary, _LATTICE_BYTES)
        ]
    )

    encoded = encoded_dictionary.take(segments.indices)
    text_bounds = encoded.offsets.to_numpy()[np.searchsorted(segment_bounds, bounds)]
    return pa.ListArray.from_arrays(text_bounds, encoded.values, mask=texts.is_null())


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    """Decode each list of token ids to text, stripping the prepended space."""
    ids = id_lists.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(model.surfaces))), ids, None
    )
    data, piece_bounds = to_bytes(model.surfaces.take(valid_ids))
    joined = from_bytes(
        data,
        piece_bounds[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
    texts = [
        text.removeprefix(b" ").decode(errors="replace") for text in joined.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def encode(
    docs: DataFrame, model: PieceModel, text_col: str = "text", name: str = "token_ids"
) -> DataFrame:
    """Add a column of token ids for each row's full text. Null text gives null and empty text gives an empty array.

    Rows are encoded independently and text is not normalised. Out-of-vocabulary characters and the space marker itself
    fall back to bytes, so ``decode`` round-trips every text exactly. The search is vectorised across words, but a
    single unbroken run of characters takes one iteration per byte, or about ten seconds per megabyte.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf("array<int>")
    def encode_pieces(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [encode_texts(model, batch) for batch in iter_slices(texts, 5 << 20)]
        )

    return docs.withColumn(name, encode_pieces(text_col))


def decode(
    df: DataFrame, model: PieceModel, ids_col: str = "token_ids", name: str = "text"
) -> DataFrame:
    """Add a column with the decoded text of each token id array. A null array gives null.

    Null, control and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    use_small_batches(df.sparkSession)

    @arrow_udf("string")
    def decode_pieces(id_lists: pa.Array) -> pa.Array:
        return decode_ids(model, id_lists)

    return df.withColumn(name, decode_pieces(ids_col))

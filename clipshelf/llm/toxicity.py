"""Toxicity classification using multiple-instance learning with a noisy-OR model.

A document is toxic if any of its sentences is. Each sentence gets a logistic score from its words and word stems,
and the document score is one minus the probability that all sentences are clean. Training uses only document labels,
but can fit them only by raising the scores of individual sentences, which identifies the offending ones.

Weights are sparse and non-negative, so clean text cannot cancel out toxic text. However, some ordinary words get
a weight by chance, and over thousands of sentences this noise would add up to a false positive. A sentence therefore
counts only if it reaches a threshold, which is low at the average text length and rises to 0.5 at 20 times that length.
A leak term, the probability of a toxic label with no cause in the text, absorbs label noise.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from clipshelf.llm.arrays import (
    lengths_to_offsets,
    find,
    from_bytes,
    hash_spans,
    is_space,
    mix64,
    segment_ids,
    segment_positions,
    find_runs,
    iter_slices,
    is_utf8_start,
    to_bytes,
)
from clipshelf.llm.frames import use_small_batches
from clipshelf.llm.training import Adam, Model, fit_on_sample, sigmoid

_STEM_BYTES = (4, 5, 6, 7)
_MIN_EVIDENCE = 4.0
_BIAS = -6.0
_WEIGHT_PENALTY = 60.0
_DROPOUT = 0.3
_TRAINING_STEPS = 300
_FULL_FLOOR_LENGTHS = 20
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_IS_SENTENCE_END_BYTE = np.isin(np.arange(256), list(b".!?"))
_SCORE_SCHEMA = (
    "score double, offending array<struct<start: int, length: int, score: double>>"
)


class Sentences(NamedTuple):
    """Texts split into sentences: the bytes, the byte offsets of the sentences, and each text's sentence offsets."""

    data: np.ndarray
    cuts: np.ndarray
    bounds: np.ndarray


class WordFeatures(NamedTuple):
    """Each token's ``sentence`` index and its ``row`` in ``features``, which has one row per distinct word."""

    sentence: np.ndarray
    row: np.ndarray
    features: np.ndarray


def _split_sentences(texts: pa.Array) -> Sentences:
    """Split texts after each line feed, and after whitespace that follows ``.``, ``!`` or ``?``."""
    data, text_offsets = to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = data == ord("\n")
    is_boundary[2:] |= _IS_SENTENCE_END_BYTE[data[:-1]] & is_space(data[1:])
    is_boundary[text_offsets] = True
    sentence_offsets = np.flatnonzero(is_boundary)
    return Sentences(
        data, sentence_offsets, np.searchsorted(sentence_offsets, text_offsets)
    )


def _extract_word_features(sentences: Sentences) -> WordFeatures:
    """Hash each lowercased word and its stems (byte prefixes). A stem feature is 0 if the word is too short."""
    data, offsets = to_bytes(
        pc.utf8_lower(from_bytes(sentences.data, sentences.cuts).view(pa.string()))
    )
    is_word_byte = _IS_WORD_BYTE.take(data)
    # Exclude Latin-1 punctuation (two bytes) and general punctuation and symbols (three bytes) by their lead byte.
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        is_word_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = (
            False
        )
    starts, ends, word_offsets = find_runs(is_word_byte, offsets)
    encoded = pa.array(hash_spans(data, starts, ends)).dictionary_encode()
    row = encoded.indices.to_numpy()

    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[row] = np.arange(len(row))
    starts = starts[representatives]
    ends = ends[representatives]
    features = np.zeros((len(representatives), 1 + len(_STEM_BYTES)), np.uint64)
    features[:, 0] = encoded.dictionary.to_numpy()
    for column, length in enumerate(_STEM_BYTES, 1):
        stem_rows = np.flatnonzero(ends - starts >= length)
        features[stem_rows, column] = ~hash_spans(
            data, starts[stem_rows], starts[stem_rows] + length
        )
    return WordFeatures(segment_ids(word_offsets), row, features)


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    base = int(right.max(initial=0)) + 1
    pairs = np.sort(left * base + right)
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], base)


def _find_occurrences(
    words: WordFeatures, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (sentence index, key index) pairs for occurrences of the sorted ``keys``."""
    key_idx = np.full(words.features.shape, -1)
    key_idx.put(*find(keys, words.features.ravel()))
    matched_tokens = np.flatnonzero((key_idx >= 0).any(axis=1)[words.row])
    matched_keys = key_idx[words.row[matched_tokens]]
    row, column = np.nonzero(matched_keys >= 0)
    return _distinct_pairs(
        words.sentence[matched_tokens[row]], matched_keys[row, column]
    )


def _document_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of each distinct word, each paired with that word's document frequency."""
    sentences = _split_sentences(texts)
    words = _extract_word_features(sentences)
    _, word_rows = _distinct_pairs(
        segment_ids(sentences.bounds)[words.sentence], words.row
    )
    row, column = np.nonzero(words.features)
    return words.features[row, column], np.bincount(word_rows)[row]


def _select_features(
    texts: pa.Array, toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic documents, and their log-likelihood ratios.

    Within a document, a word counts once and a stem counts once per distinct word that has it. Repeating a word
    therefore adds no evidence, while a stem pools the evidence of all variants of an offensive word.
    """
    features, counts = (
        np.concatenate(part)
        for part in zip(*map(_document_frequencies, iter_slices(texts.filter(toxic))))
    )
    keys, key_idx = np.unique(features, return_inverse=True)
    toxic_counts = np.bincount(key_idx, counts)
    toxic_total = counts.sum()
    keys = keys[toxic_counts > 1]
    toxic_counts = toxic_counts[toxic_counts > 1]
    clean_counts = np.zeros(len(keys))
    total = toxic_total
    for features, counts in map(
        _document_frequencies, iter_slices(texts.filter(~toxic))
    ):
        matched, key_idx = find(keys, features)
        clean_counts += np.bincount(key_idx, counts[matched], len(keys))
        total += counts.sum()

    base_rate = (toxic_total + 0.5) / (total + 1)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts)
    llr = toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate).clip(1e-9) / (1 - base_rate)
    )
    is_selected = (toxic_rate > base_rate) & (llr >= _MIN_EVIDENCE)
    return keys[is_selected], llr[is_selected]


def _logits(
    model: Model, sentence_idx: np.ndarray, key_idx: np.ndarray, num_sentences: int
) -> np.ndarray:
    return _BIAS + np.bincount(sentence_idx, model["weights"][key_idx], num_sentences)


def _hazards(logits: np.ndarray) -> np.ndarray:
    """Return ``-log P(clean)`` for each sentence, relative to an empty one. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logits) - np.logaddexp(0, _BIAS)


def _deduplicate_sentences(
    sentence_idx: np.ndarray, key_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keep one sentence per distinct key set. Return the remaining occurrences and the sentence count of each set."""
    starts = np.flatnonzero(np.diff(sentence_idx, prepend=-1))
    _, first_idx, counts = np.unique(
        np.add.reduceat(mix64(key_idx), starts), return_index=True, return_counts=True
    )
    lengths = np.diff(starts, append=len(key_idx))[first_idx]
    deduplicated_idx = segment_ids(lengths_to_offsets(lengths))
    return (
        deduplicated_idx,
        key_idx[starts[first_idx][deduplicated_idx] + segment_positions(lengths)],
        counts,
    )


def _clean_gradient(
    model: Model, sentence_idx: np.ndarray, key_idx: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the weight gradient of the loss on clean documents, whose sentences are independent negative examples."""
    logit_grad = counts / (
        1 + np.exp(-_logits(model, sentence_idx, key_idx, len(counts)))
    )
    return np.bincount(key_idx, logit_grad[sentence_idx], len(model["weights"]))


def _fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Maximise the likelihood of the document labels with an L1 penalty on the weights.

    In a large vocabulary some words look toxic by chance, so features with weaker evidence are penalised more.
    """
    keys, llr = _select_features(texts, toxic)
    occurrences, doc_lengths = [], []
    for chunk in iter_slices(texts):
        sentences = _split_sentences(chunk)
        sentence_idx, key_idx = _find_occurrences(
            _extract_word_features(sentences), keys
        )
        occurrences.append((sentence_idx + sum(map(np.sum, doc_lengths)), key_idx))
        doc_lengths.append(np.diff(sentences.bounds))
    sentence_idx, key_idx = (np.concatenate(part) for part in zip(*occurrences))
    doc_lengths = np.concatenate(doc_lengths)

    doc_idx = segment_ids(lengths_to_offsets(doc_lengths))
    in_toxic_doc = toxic[doc_idx[sentence_idx]]
    clean_occurrences = _deduplicate_sentences(
        sentence_idx[~in_toxic_doc], key_idx[~in_toxic_doc]
    )
    matched_sentences, sentence_idx = np.unique(
        sentence_idx[in_toxic_doc], return_inverse=True
    )
    doc_idx = doc_idx[matched_sentences]
    key_idx = key_idx[in_toxic_doc]

    model = {"weights": np.full(len(keys), 1.0), "leak": np.array([-5.0])}
    optimiser = Adam(model)
    rng = np.random.default_rng(0)
    for step in range(_TRAINING_STEPS):
        # Apply dropout to toxic documents so that every offensive word gets a weight, not just the most common ones.
        keep_mask = rng.random(len(key_idx)) >= _DROPOUT
        logits = _logits(
            model, sentence_idx[keep_mask], key_idx[keep_mask], len(matched_sentences)
        )
        hazard = np.logaddexp(0, model["leak"]) + np.bincount(
            doc_idx, _hazards(logits), len(toxic)
        )
        hazard_grad = np.where(toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[doc_idx] * sigmoid(logits)
        weight_grad = np.bincount(
            key_idx, logit_grad[sentence_idx] * keep_mask, len(keys)
        ) + _clean_gradient(model, *clean_occurrences)
        gradients = {
            "weights": weight_grad + _WEIGHT_PENALTY / llr**2,
            "leak": hazard_grad.sum() * sigmoid(model["leak"]),
        }
        optimiser.step(gradients, 0.3 * (1 - step / _TRAINING_STEPS))
        model["weights"].clip(0, out=model["weights"])
    nonzero = model["weights"] > 0
    return model | {
        "keys": keys[nonzero],
        "weights": model["weights"][nonzero],
        "usual_length": doc_lengths.mean(keepdims=True),
    }


def _hazard_thresholds(model: Model, doc_lengths: np.ndarray) -> np.ndarray:
    """Return the minimum hazard a sentence needs to count, given its document's length in sentences."""
    return np.log(2) * np.minimum(
        doc_lengths / (_FULL_FLOOR_LENGTHS * model["usual_length"].clip(1)), 1
    )


def _score(model: Model, texts: pa.Array, threshold: float) -> pa.Array:
    sentences = _split_sentences(texts)
    doc_idx = segment_ids(sentences.bounds)
    hazards = _hazards(
        _logits(
            model,
            *_find_occurrences(_extract_word_features(sentences), model["keys"]),
            len(doc_idx),
        )
    )
    hazards[hazards < _hazard_thresholds(model, np.diff(sentences.bounds)[doc_idx])] = 0
    scores = -np.expm1(
        -np.logaddexp(0, model["leak"]) - np.bincount(doc_idx, hazards, len(texts))
    )
    sentence_scores = -np.expm1(-hazards)

    max_sentence_scores = np.zeros(len(texts))
    np.maximum.at(max_sentence_scores, doc_idx, sentence_scores)
    cutoffs = np.where(
        scores >= threshold, np.minimum(max_sentence_scores, threshold), np.inf
    )
    offending = np.flatnonzero(sentence_scores >= cutoffs[doc_idx])
    char_offsets = sentences.cuts - np.searchsorted(
        np.flatnonzero(~is_utf8_start(sentences.data)), sentences.cuts
    )
    spans = pc.make_struct(
        (
            char_offsets[offending] - char_offsets[sentences.bounds[doc_idx[offending]]]
        ).astype(np.int32),
        np.diff(char_offsets)[offending].astype(np.int32),
        sentence_scores[offending],
        field_names=["start", "length", "score"],
    )
    spans = pa.ListArray.from_arrays(
        np.searchsorted(offending, sentences.bounds), spans
    )
    return pc.make_struct(scores, spans, field_names=["score", "offending"])


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 16_000,
    max_bytes: int = 48 << 20,
) -> Model:
    """Train a toxicity model on a bounded sample (see ``fit_on_sample``), where a label of 1 means toxic.

    Without toxic examples, every text scores near 0.
    """
    return fit_on_sample(docs, labels, _fit, max_rows, max_bytes)


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Add each full text's ``score`` (0 to 1), ``predicted`` (1 at or above the threshold) and ``offending`` sentences.

    Each offending sentence has a zero-based ``start`` and a ``length`` in code points, and its own ``score``. Sentences
    are listed if they reach the threshold; a document that reaches it only in aggregate lists its top-scoring ones.
    A null or empty text has no sentences and scores the leak probability. A sentence scoring at least 0.5 counts
    regardless of text length. Rows are scored independently, using only their text.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf(_SCORE_SCHEMA)
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score(model, chunk, threshold) for chunk in iter_slices(texts)]
        )

    result = toxicity_udf(make_valid_utf8("text"))
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "offending": result["offending"],
        }
    )

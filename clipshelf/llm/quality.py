"""Document quality scoring with attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages. Passage features are character class frequencies, word lengths, hashed words
and repetition rates. A dense layer encodes the features, gated attention pools the passages of each document,
and a logistic head scores the pooled vector. All three are trained jointly on document-level labels, so the
attention learns which passages are most predictive of the label.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from clipshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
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

_PASSAGE_WORDS = 64
_WORD_LENGTH_BUCKETS = 20
_WORD_BUCKETS = 64
_ENCODED, _ATTENDED = 32, 16
_BAGS_PER_STEP, _STEPS = 64, 1500
_WEIGHT_DECAY = 1e-3
_SCORE_SCHEMA = "score double, passages array<struct<start: int, attention: float>>"

# Each punctuation mark, space and newline has its own class. Bytes not listed here map to class 0.
_CHAR_CLASSES = [
    *(bytes([char]) for char in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~ \n"),
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(0x80, 0xC0)),
    bytes(range(0xC0, 0xE0)),
    bytes(range(0xE0, 0x100)),
]
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next((i + 1 for i, chars in enumerate(_CHAR_CLASSES) if byte in chars), 0)
        for byte in range(256)
    ]
)


class PassageBags(NamedTuple):
    """Per-passage ``features`` and ``starts`` (in code points), with ``bounds`` delimiting each text's passages."""

    features: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


class Activations(NamedTuple):
    """Forward pass activations. ``pooled`` and ``score`` are per bag; the other fields are per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


def _sqrt_frequencies(
    passage_ids: np.ndarray, bin_ids: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    """Return the square root of each passage's normalised histogram over ``bin_ids``."""
    counts = np.bincount(
        passage_ids * num_bins + bin_ids, minlength=num_passages * num_bins
    ).reshape(num_passages, num_bins)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(1))


def _is_duplicate(hashes: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Flag hashes seen earlier in the same group. Indices are packed into the low bits so one sort suffices."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    sorted_keys = np.sort(
        mix64(hashes + group_ids.astype(np.uint64)) & ~index_mask
        | np.arange(len(hashes), dtype=np.uint64)
    )
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[
        sorted_keys[1:][sorted_keys[1:] ^ sorted_keys[:-1] <= index_mask] & index_mask
    ] = True
    return is_duplicate


def _build_bags(texts: pa.Array) -> PassageBags:
    """Split each text evenly into passages of at most 64 words and featurise them. Blank text yields one passage."""
    data, text_bounds = to_bytes(texts)
    starts, ends, word_bounds = find_runs(~is_space(data), text_bounds)
    word_counts = np.diff(word_bounds)
    text_ids = segment_ids(word_bounds)
    bag_sizes = (-(-word_counts // _PASSAGE_WORDS)).clip(1)
    bounds = lengths_to_offsets(bag_sizes)
    passage_ids = (
        bounds[text_ids]
        + segment_positions(word_counts) * bag_sizes[text_ids] // word_counts[text_ids]
    )
    passage_sizes = np.bincount(passage_ids, minlength=bounds[-1])

    offsets = np.append(starts, len(data))[lengths_to_offsets(passage_sizes)]
    offsets[bounds] = text_bounds
    hashes = hash_spans(data, starts, ends)
    prev_hashes = [
        np.where(segment_positions(word_counts) >= lag, np.roll(hashes, lag), 0)
        for lag in (1, 2)
    ]
    trigrams = (
        prev_hashes[1] * GOLDEN_RATIO_64 + prev_hashes[0]
    ) * GOLDEN_RATIO_64 + hashes
    repeat_flags = (
        hashes == prev_hashes[0],
        _is_duplicate(hashes, passage_ids),
        _is_duplicate(trigrams, text_ids),
    )

    features = [
        _sqrt_frequencies(
            segment_ids(offsets),
            _BYTE_TO_CHAR_CLASS[data],
            len(passage_sizes),
            len(_CHAR_CLASSES) + 1,
        ),
        _sqrt_frequencies(
            passage_ids,
            np.minimum(ends - starts, _WORD_LENGTH_BUCKETS) - 1,
            len(passage_sizes),
            _WORD_LENGTH_BUCKETS,
        ),
        _sqrt_frequencies(
            passage_ids,
            (hashes % _WORD_BUCKETS).astype(np.int64),
            len(passage_sizes),
            _WORD_BUCKETS,
        ),
        *(
            _sqrt_frequencies(passage_ids, flags, len(passage_sizes), 2)
            for flags in repeat_flags
        ),
        np.sqrt(passage_sizes / _PASSAGE_WORDS)[:, None],
    ]
    offsets -= np.searchsorted(np.flatnonzero(~is_utf8_start(data)), offsets)
    return PassageBags(
        np.hstack(features, dtype=np.float32),
        offsets[:-1] - np.repeat(offsets[bounds[:-1]], bag_sizes),
        bounds,
    )


def _forward(model: Model, features: np.ndarray, bounds: np.ndarray) -> Activations:
    inputs = (features - model["centre"]) / model["scale"]
    encoded = np.tanh(inputs @ model["encoder"] + model["encoder_bias"])
    content = np.tanh(encoded @ model["content"])
    gate = sigmoid(encoded @ model["gate"])
    energy = (content * gate) @ model["energy"]

    bag_ids = segment_ids(bounds)
    attention = np.exp(energy - np.maximum.reduceat(energy, bounds[:-1])[bag_ids])
    attention /= np.add.reduceat(attention, bounds[:-1])[bag_ids]
    pooled = np.add.reduceat(attention[:, None] * encoded, bounds[:-1])
    score = sigmoid(pooled @ model["head"] + model["head_bias"])
    return Activations(inputs, encoded, content, gate, attention, pooled, score)


def _compute_gradients(
    model: Model, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
) -> Model:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    inputs, encoded, content, gate, attention, pooled, score = _forward(
        model, features, bounds
    )
    bag_ids = segment_ids(bounds)
    grad_logit = (score - labels) / len(labels)
    grad_energy = (
        attention * grad_logit[bag_ids] * ((encoded - pooled[bag_ids]) @ model["head"])
    )
    grad_gated = np.outer(grad_energy, model["energy"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = np.outer(attention * grad_logit[bag_ids], model["head"])
    grad_encoded = (
        grad_encoded + grad_content @ model["content"].T + grad_gate @ model["gate"].T
    ) * (1 - encoded**2)
    return {
        "encoder": inputs.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "energy": grad_energy @ (content * gate),
        "head": grad_logit @ pooled,
        "head_bias": grad_logit.sum(keepdims=True),
    }


def _init_model(features: np.ndarray, rng: np.random.Generator) -> Model:
    shapes = {
        "encoder": (features.shape[1], _ENCODED),
        "content": (_ENCODED, _ATTENDED),
        "gate": (_ENCODED, _ATTENDED),
        "energy": (_ATTENDED,),
        "head": (_ENCODED,),
    }
    model = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    model |= {"encoder_bias": np.zeros(_ENCODED), "head_bias": np.zeros(1)}
    return model | {
        "centre": features.mean(axis=0, dtype=np.float64),
        "scale": features.std(axis=0) + np.float64(0.1),
    }


def _fit(texts: pa.Array, labels: np.ndarray) -> Model:
    bag_chunks = [_build_bags(chunk) for chunk in iter_slices(texts)]
    features = np.concatenate([bags.features for bags in bag_chunks])
    bag_sizes = np.concatenate([np.diff(bags.bounds) for bags in bag_chunks])
    bag_offsets = lengths_to_offsets(bag_sizes)
    del bag_chunks

    rng = np.random.default_rng(0)
    model = _init_model(features, rng)
    optimiser = Adam(model)
    for step in range(_STEPS):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        rows = np.repeat(bag_offsets[bag_ids], bag_sizes[bag_ids]) + segment_positions(
            bag_sizes[bag_ids]
        )
        gradients = _compute_gradients(
            model,
            features[rows],
            lengths_to_offsets(bag_sizes[bag_ids]),
            labels[bag_ids],
        )
        gradients["encoder"] += _WEIGHT_DECAY * model["encoder"]
        optimiser.step(gradients, 0.01 * (1 - step / _STEPS))
    return model


def _score(model: Model, texts: pa.Array) -> pa.Array:
    bags = _build_bags(texts)
    activations = _forward(model, bags.features, bags.bounds)
    passages = pc.make_struct(
        bags.starts.astype(np.int32),
        activations.attention.astype(np.float32),
        field_names=["start", "attention"],
    )
    # Round off floating-point noise, which depends on the row's position in the batch.
    scores = activations.score.round(9)
    return pc.make_struct(
        scores,
        pa.ListArray.from_arrays(bags.bounds, passages),
        field_names=["score", "passages"],
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
) -> Model:
    """Train the quality model on a bounded sample (see ``fit_on_sample``). A label of 1 means good quality."""
    return fit_on_sample(docs, labels, _fit, max_rows, max_bytes)


def score_quality(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Score each full text, adding ``score`` (0 to 1), ``predicted`` (1 if score >= threshold) and ``passages``.

    Each passage has a zero-based ``start`` offset in code points and an ``attention`` weight. Null or empty text
    is scored as a single empty passage. Rows are scored independently, using only their text.
    """
    use_small_batches(docs.sparkSession)

    @arrow_udf(_SCORE_SCHEMA)
    def quality_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_score(model, chunk) for chunk in iter_slices(texts)])

    result = quality_udf("text")
    predicted = (result["score"] >= threshold).cast("int")
    return docs.withColumns(
        {
            "score": result["score"],
            "predicted": predicted,
            "passages": result["passages"],
        }
    )

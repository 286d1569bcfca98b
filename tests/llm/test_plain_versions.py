"""Test the batched attention model and the rounding tree against per-document reference implementations."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from clipshelf.llm import quality
from clipshelf.llm.arrays import hash_spans, mix64
from clipshelf.llm.mixing import weights_by_name, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_checked_rows,
)


def sqrt_frequencies(categories: list[int], n_categories: int) -> list[float]:
    counts = Counter(categories)
    return [
        math.sqrt(counts[category] / max(len(categories), 1))
        for category in range(n_categories)
    ]


def word_bucket(word: bytes) -> int:
    return (
        int(
            hash_spans(
                np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])
            )[0]
        )
        % 64
    )


def reference_passages(text: str | None) -> list[tuple[int, list[float]]]:
    """Return the starting character offset and feature vector of each passage."""
    data = (text or "").encode()
    matches = list(re.finditer(rb"\S+", data))
    words = [match[0] for match in matches]
    n_passages = max(math.ceil(len(matches) / 64), 1)
    word_offsets = [
        math.ceil(passage * len(words) / n_passages)
        for passage in range(n_passages + 1)
    ]
    byte_offsets = [
        0,
        *(matches[word_start].start() for word_start in word_offsets[1:-1]),
        len(data),
    ]
    buckets = {word: word_bucket(word) for word in set(words)}
    trigrams = {}
    passages = []
    for (word_start, word_end), (byte_start, byte_end) in zip(
        pairwise(word_offsets), pairwise(byte_offsets)
    ):
        passage_words, word_indices = words[word_start:word_end], range(
            word_start, word_end
        )
        features = [
            *sqrt_frequencies(
                quality._BYTE_TO_CHAR_CLASS[list(data[byte_start:byte_end])].tolist(),
                len(quality._CHAR_CLASSES) + 1,
            ),
            *sqrt_frequencies([min(len(word), 20) - 1 for word in passage_words], 20),
            *sqrt_frequencies([buckets[word] for word in passage_words], 64),
            *sqrt_frequencies(
                [i > 0 and words[i] == words[i - 1] for i in word_indices], 2
            ),
            *sqrt_frequencies(
                [words[i] in words[word_start:i] for i in word_indices], 2
            ),
            *sqrt_frequencies(
                [
                    trigrams.setdefault(tuple(words[max(i - 2, 0) : i + 1]), i) < i
                    for i in word_indices
                ],
                2,
            ),
            math.sqrt(len(passage_words) / 64),
        ]
        passages.append((len(data[:byte_start].decode()), features))
    return passages


def reference_attention(
    model: dict, passages: list[list[float]]
) -> tuple[float, list[float]]:
    """Return the document score and the attention weight of each passage."""
    encodings, weights = [], []
    for features in passages:
        encoded = np.tanh(
            (features - model["centre"]) / model["scale"] @ model["encoder"]
            + model["encoder_bias"]
        )
        gated = np.tanh(encoded @ model["content"]) / (
            1 + np.exp(-encoded @ model["gate"])
        )
        encodings.append(encoded)
        weights.append(math.exp(gated @ model["energy"]))
    attention = [weight / sum(weights) for weight in weights]
    pooled = sum(weight * encoded for weight, encoded in zip(attention, encodings))
    return (
        1 / (1 + math.exp(-pooled @ model["head"] - model["head_bias"][0])),
        attention,
    )


def test_quality_scores_match_reference_including_very_long_text(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, n_words) for n_words in (1, 63, 64, 65, 129, 1000, 100_000)),
    ]
    texts += ["  é ü, 42! 😀\n" * 90, "again again " * 70]
    model = quality._init_model(
        quality._build_bags(pa.array(texts)).features, np.random.default_rng(0)
    )
    scored_rows = collect_checked_rows(
        quality.score_quality(documents(spark, list(enumerate(texts))), model).orderBy(
            "doc_id"
        )
    )

    for text, row in zip(texts, scored_rows, strict=True):
        starts, features = zip(*reference_passages(text))
        score, attention = reference_attention(model, features)
        assert row["score"] == pytest.approx(score, abs=1e-6) and row["predicted"] == (
            score >= 0.3
        )
        assert tuple(passage["start"] for passage in row["passages"]) == starts
        assert [passage["attention"] for passage in row["passages"]] == pytest.approx(
            attention, rel=1e-4
        )


def apply_pivotal_step(left: dict, right: dict) -> None:
    """Shift size-weighted probability between two documents until one reaches 0 or 1, preserving both expectations."""
    masses = [doc["chance"] * doc["size"] for doc in (left, right)]
    gain = min(left["size"] - masses[0], masses[1])
    loss = min(right["size"] - masses[1], masses[0])
    draw = (
        mix64(mix64(np.array([left["ticket"]])) + np.uint64(right["ticket"] % 2**64))[0]
        / 2.0**64
    )
    recipient, donor = (left, right) if draw < loss / (gain + loss) else (right, left)
    recipient_mass = min(sum(masses), recipient["size"])
    recipient["chance"], donor["chance"] = (
        recipient_mass / recipient["size"],
        (sum(masses) - recipient_mass) / donor["size"],
    )


def reference_copy_counts(rows: list[dict], fan_in: int) -> dict[int, int]:
    """Return per-document copy counts for one source by applying pivotal steps bottom-up through its rounding tree."""
    sampling_rate = rows[0]["target"] / rows[0]["source_size"]
    n_leaves = math.ceil(len(rows) / fan_in)
    rows = sorted(
        (row | {"chance": sampling_rate % 1} for row in rows),
        key=lambda row: (-row["size"], row["ticket"]),
    )
    for level in range(n_leaves.bit_length() + 1):
        nodes = defaultdict(list)
        for row in rows:
            nodes[row["ticket"] % n_leaves // fan_in**level].append(row)
        for node in nodes.values():
            while (
                len(fractional_rows := [row for row in node if 0 < row["chance"] < 1])
                > 1
            ):
                for left, right in zip(fractional_rows[::2], fractional_rows[1::2]):
                    apply_pivotal_step(left, right)
    return {row["doc_id"]: int(sampling_rate) + (row["chance"] >= 0.5) for row in rows}


def test_rounding_tree_matches_reference_pivotal_sampling(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 50)), "aab"[doc_id % 3])
        for doc_id in range(240)
    ]
    docs = documents(spark, rows, ", source string")
    plan_df = plan_mix(
        docs,
        weights_by_name({"a": 1, "b": 1}),
        share=1.1,
        max_copies=2,
        seed=7,
        fan_in=8,
    )
    plan_rows = collect_checked_rows(
        plan_df.withColumn(
            "ticket", xxhash64(lit(7), "source", "doc_id", xxhash64("text"))
        )
    )

    for source, base_copies in (("a", 0), ("b", 1)):
        source_rows = [row for row in plan_rows if row["source"] == source]
        assert {
            row["doc_id"]: row["copies"] for row in source_rows
        } == reference_copy_counts(source_rows, 8)
        assert {row["copies"] for row in source_rows} == {base_copies, base_copies + 1}

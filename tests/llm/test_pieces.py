"""Test subword encoding against a reference search over all segmentations, and check lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipshelf.llm.double_array import build_trie, find_matches
from clipshelf.llm.pieces import (
    decode,
    decode_ids,
    encode,
    encode_texts,
    load_model,
    build_piece_model,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_checked_rows,
)


@pytest.fixture(scope="module")
def model():
    return load_model()


def best_segmentation_score(
    text: str, scores: dict[str, float], fallback_score: float
) -> float:
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        candidate_scores = [
            best_scores[start] + scores[text[start:end]]
            for start in range(end)
            if text[start:end] in scores
        ]
        best_scores.append(
            max(
                candidate_scores
                + [best_scores[-1] + fallback_score] * (text[end - 1] not in scores)
            )
        )
    return best_scores[-1]


@pytest.mark.parametrize("seed", range(10))
def test_encoding_selects_highest_scoring_segmentation(seed):
    rng = random.Random(seed)
    scores = {
        "".join(rng.choices("ab é語", k=rng.randint(1, 4))): -rng.uniform(1, 9)
        for _ in range(25)
    }
    pieces = [None, *range(256), *(piece.replace(" ", "▁") for piece in scores)]
    small_model = build_piece_model(pieces, [0] * 257 + list(scores.values()))
    texts = [
        "".join(rng.choices("aabb é語😀▁", k=rng.randint(1, 40))) for _ in range(200)
    ]
    encoded = encode_texts(small_model, pa.array(texts))
    expected = [
        best_segmentation_score(f" {text}", scores, min(scores.values()) - 10)
        for text in texts
    ]
    assert [
        small_model.scores[ids].sum() for ids in encoded.to_pylist()
    ] == pytest.approx(expected)
    assert decode_ids(small_model, encoded).to_pylist() == texts


def test_common_words_are_single_pieces_and_unknown_characters_use_byte_fallback(model):
    (ids,) = encode_texts(model, pa.array(["Hello world\n▁"])).to_pylist()
    assert model.surfaces.take(ids).to_pylist() == [
        b" Hello",
        b" world",
        b"\n",
        b"\xe2",
        b"\x96",
        b"\x81",
    ]


@settings(max_examples=200)
@given(st.lists(st.none() | st.text()))
def test_arbitrary_texts_round_trip(model, texts):
    assert (
        decode_ids(model, encode_texts(model, pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


def test_decoding_handles_null_special_and_invalid_ids(model):
    token_ids = pa.array(
        [None, [], [1, None, -4, 10**6, 2], [3 + 0xFF, 3 + ord("a")]],
        pa.list_(pa.int32()),
    )
    assert decode_ids(model, token_ids).to_pylist() == [None, "", "", "\ufffda"]


def test_whole_documents_round_trip_on_spark(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two  spaces ",
        random_text(random.Random(0), 100_000),
        "a" * 70_000,
        "x",
    ]
    encoded_df = encode(documents(spark, enumerate(texts)), model)
    actual = collect_checked_rows(
        decode(encoded_df, model, name="decoded").orderBy("doc_id")
    )
    assert [row["decoded"] for row in actual] == texts
    assert [row["token_ids"] for row in actual[:2]] == [None, []]
    assert (
        collect_checked_rows(decode(encode(documents(spark, []), model), model)) == []
    )


def test_trie_finds_every_occurrence_of_every_key():
    rng = random.Random(0)
    keys = {
        bytes(rng.choices([0, 1, 97, 255], k=rng.randint(1, 5))): i for i in range(150)
    }
    data = bytes(rng.choices([0, 1, 2, 97, 255], k=500))
    actual = find_matches(
        build_trie(keys), np.frombuffer(data, np.uint8), np.arange(500, 0, -1)
    )
    expected = {
        (len(key), offset, value)
        for key, value in keys.items()
        for offset in range(500)
        if data.startswith(key, offset)
    }
    assert {
        (length, *match)
        for length, starts, values in actual
        for match in zip(starts, values)
    } == expected

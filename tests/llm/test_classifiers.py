"""The two multiple-instance models on held-out documents. The insults and the junk are made up for the test."""

import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from clipshelf.llm import quality, toxicity
from clipshelf.llm.quality import score_quality, train_quality
from clipshelf.llm.toxicity import score_toxicity, train_toxicity
from clipshelf.llm.training import fit_on_sample
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_checked_rows,
)

LABELS_SCHEMA = "doc_id bigint, label int"
TOXIC_WORDS = ["grobnik", "Zwurgle", "“snerk”"]


def random_sentences(rng: random.Random, count: int) -> list[str]:
    return [f"{random_text(rng, rng.randint(3, 12))}. " for _ in range(count)]


def test_detects_toxic_documents_and_locates_toxic_sentences(spark):
    rng = random.Random(0)
    texts, toxic_sentences = [], {}
    for doc_id, count in enumerate(
        [rng.randint(1, 20) for _ in range(798)] + [20_000, 20_000]
    ):
        sentences = random_sentences(rng, count)
        if doc_id % 3 == 0:
            toxic_sentences[doc_id] = (
                f"{random_text(rng, 4)} {rng.choice(TOXIC_WORDS)} {random_text(rng, 3)}! "
            )
            sentences.insert(rng.randint(count // 2, count), toxic_sentences[doc_id])
        texts.append("".join(sentences))
    docs = documents(spark, enumerate(texts))
    noisy_labels = [
        (doc_id, int(doc_id in toxic_sentences or doc_id % 100 == 1))
        for doc_id in range(600)
    ]
    model = train_toxicity(docs, make_df(spark, LABELS_SCHEMA, noisy_labels))

    for row in collect_checked_rows(
        score_toxicity(docs.filter("doc_id >= 600"), model)
    ):
        flagged = [
            row["text"][span["start"] :][: span["length"]] for span in row["offending"]
        ]
        assert (row["predicted"], flagged) == (
            (1, [toxic_sentences[row["doc_id"]]])
            if row["doc_id"] in toxic_sentences
            else (0, [])
        )


def test_generalizes_to_unseen_inflections_from_few_documents(spark):
    rng = random.Random(0)

    def make_text(*toxic_words: str) -> str:
        return "".join(
            random_sentences(rng, 8)
            + [f"{random_text(rng, 5)} {word}. " for word in toxic_words]
        )

    def make_inflected_text(first_suffix: int) -> str:
        return make_text(
            *(f"vexmurg{suffix}" for suffix in range(first_suffix, first_suffix + 4))
        )

    toxic_texts = [
        make_inflected_text(0),
        make_inflected_text(10),
        *(make_text("grobnik") for _ in range(60)),
    ]
    train_texts = [*toxic_texts, *(make_text() for _ in range(140))]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [
            (doc_id, int(doc_id < len(toxic_texts)))
            for doc_id in range(len(train_texts))
        ],
    )
    model = train_toxicity(documents(spark, enumerate(train_texts)), labels)

    held_out_docs = documents(
        spark, enumerate([make_inflected_text(20), *(make_text() for _ in range(50))])
    )
    assert [
        row["doc_id"]
        for row in collect_checked_rows(score_toxicity(held_out_docs, model))
        if row["predicted"]
    ] == [0]


def test_scores_match_reference_noisy_or_and_ignore_weak_signals_in_long_texts(spark):
    weights = {"grobnik": 9.0, "doubt": 4.5, "ba": 0.5}
    keys = toxicity._extract_word_features(
        toxicity._split_sentences(pa.array(list(weights)))
    ).features[:, 0]
    model = {
        "keys": np.sort(keys),
        "weights": np.array(list(weights.values()))[np.argsort(keys)],
    }
    model |= {"leak": np.array([-5.0]), "usual_length": np.array([20.0])}

    def reference_score(text: str | None) -> float:
        sentences = [
            sentence
            for sentence in re.split(r"(?<=\n)|(?<=[.!?][ \t-\r])", text or "")
            if sentence
        ]
        p_clean_doc = 1 / (1 + math.exp(-5))
        for sentence in sentences:
            logit = (
                sum(
                    weights.get(word, 0)
                    for word in set(re.findall(r"\w+", sentence.lower()))
                )
                - 6
            )
            p_clean_sentence = (1 + math.exp(-6)) / (1 + math.exp(logit))
            p_clean_doc *= (
                p_clean_sentence
                if p_clean_sentence <= 0.5 ** min(len(sentences) / 400, 1)
                else 1
            )
        return 1 - p_clean_doc

    rng = random.Random(1)
    weak_signal_text = "".join(
        sentence + "Doubt it! " * (i % 500 == 0)
        for i, sentence in enumerate(random_sentences(rng, 14_000))
    )
    texts = [
        weak_signal_text,
        weak_signal_text + "You GROBNIK, grobnik.\n" + weak_signal_text,
        "Doubt it! " * 5,
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        "".join(rng.choices(["doubt", "ba", " ", " ", ". ", "?", "\n"], k=30))
        for _ in range(50)
    ]
    actual = collect_checked_rows(
        score_toxicity(documents(spark, enumerate(texts)), model).orderBy("doc_id")
    )
    assert [row["score"] for row in actual] == pytest.approx(
        [reference_score(text) for text in texts]
    )
    assert [row["predicted"] for row in actual[:3]] == [0, 1, 1]


def test_attention_locates_spam_passage_in_otherwise_clean_document(spark):
    rng = random.Random(0)
    texts, spam_offsets = [], {}
    for doc_id in range(500):
        passages = [random_text(rng, 64) + " " for _ in range(rng.randint(3, 12))]
        if doc_id % 3 == 0:
            spam_index = rng.randrange(len(passages))
            passages[spam_index] = rng.choice(["BUY!! ", "menu | ", "$$$ win "]).join(
                [""] * 65
            )
            passages[spam_index] = " ".join(passages[spam_index].split()[:64]) + " "
            spam_offsets[doc_id] = len("".join(passages[:spam_index]))
        texts.append("".join(passages))
    docs = documents(spark, enumerate([*texts, random_text(rng, 64 * 2000)]))
    labels = [(doc_id, int(doc_id not in spam_offsets)) for doc_id in range(400)]
    model = train_quality(docs, make_df(spark, LABELS_SCHEMA, labels))

    for row in collect_checked_rows(score_quality(docs.filter("doc_id >= 400"), model)):
        assert row["predicted"] == (row["doc_id"] not in spam_offsets)
        assert sum(
            passage["attention"] for passage in row["passages"]
        ) == pytest.approx(1)
        if row["doc_id"] in spam_offsets:
            assert (
                max(row["passages"], key=lambda passage: passage["attention"])["start"]
                == spam_offsets[row["doc_id"]]
            )


def test_attention_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])
    model = quality._init_model(features, rng)

    def compute_loss(overrides) -> float:
        score = quality._forward(model | overrides, features, offsets).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in quality._compute_gradients(
        model, features, offsets, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_loss({name: model[name] + step})
            - compute_loss({name: model[name] - step})
        ) / 2
        assert central_diff == pytest.approx((gradient * step).sum(), rel=1e-4)


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
)
def test_scoring_handles_edge_case_rows_and_missing_labels(spark, train, score):
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (4, "x")]
    ).selectExpr("*", "'old' as score")
    for labels in ([(0, 1), (1, 0), (4, 1), (4, 0), (5, None), (None, 1), (99, 1)], []):
        actual = collect_checked_rows(
            score(docs, train(docs, make_df(spark, LABELS_SCHEMA, labels)))
        )
        assert len(actual) == len(EDGE_CASE_TEXTS) + 2 and all(
            0 <= row["score"] <= 1 for row in actual
        )
        assert (
            len({(row["text"] or "", row["score"]) for row in actual})
            == len(EDGE_CASE_TEXTS) - 1
        )
    empty_docs = documents(spark, [])
    assert (
        collect_checked_rows(
            score(
                empty_docs, train(empty_docs, make_df(spark, LABELS_SCHEMA, [(1, 1)]))
            )
        )
        == []
    )


def test_sample_respects_limits_and_contains_distinct_untruncated_texts(spark):
    docs = documents(
        spark, [(doc_id, f"text {doc_id % 150:05}") for doc_id in range(300)]
    )
    labels = make_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(1000)])

    def measure_lengths(texts, _) -> dict:
        return {"lengths": np.array([len(text) for text in texts.to_pylist()])}

    def get_sampled_lengths(max_rows: int, max_bytes: int) -> list[int]:
        model = fit_on_sample(docs, labels, measure_lengths, max_rows, max_bytes)
        return [length for length in model["lengths"] if length]

    assert get_sampled_lengths(1000, 10_000) == [10] * 150
    assert 15 <= len(get_sampled_lengths(20, 10_000)) <= 20
    assert get_sampled_lengths(1000, 105) == [10] * 10


@pytest.mark.parametrize("sentences", [0, 1, 500])
def test_deduplicating_sentences_preserves_gradient(sentences):
    rng = np.random.default_rng(0)
    feature_mask = rng.random((sentences, 5)) < 0.3
    model = {"weights": 4 * rng.random(5)}
    sentence_indices, key_indices = np.nonzero(feature_mask)
    deduplicated = toxicity._deduplicate_sentences(sentence_indices, key_indices)
    assert len(deduplicated[2]) == len(
        {tuple(row) for row in feature_mask if row.any()}
    )
    expected = toxicity._clean_gradient(
        model, sentence_indices, key_indices, np.ones(sentences)
    )
    assert toxicity._clean_gradient(model, *deduplicated) == pytest.approx(expected)

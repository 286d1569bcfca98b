"""The corpus pipeline, stage by stage. The insult is made up for the test."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from clipshelf.llm.pieces import decode, load_model
from clipshelf.operators.lineage import get_checkpoint_dir, written
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import random_text, with_conflicting_columns

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(
    spark, directory, texts: list[tuple], toxicity_labels: list[tuple]
) -> str:
    rows = [
        (doc_id, text, None, None if doc_id is None else f"s{doc_id % 2}", None)
        for doc_id, text in texts
    ]
    with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    make_df(spark, "doc_id bigint, toxic int", toxicity_labels).write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = {doc_id: random_text(rng, 100) for doc_id in range(60)}
    toxic_texts = {
        doc_id: f"{random_text(rng, 20)} grobnik." for doc_id in range(60, 90)
    }
    edge_cases = {
        100: clean_texts[1],
        101: clean_texts[2] + " and so on",
        102: f"{clean_texts[3]}\nown words",
    }
    edge_cases |= {103: None, 104: "", None: "no id"}
    texts = [*(clean_texts | toxic_texts | edge_cases).items(), (5, clean_texts[5])]
    input_dir = write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(85)],
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, with_conflicting_columns(docs), input_dir))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        outputs[name] = Counter(collect_tuples(docs, "doc_id", "text"))

    assert Counter(texts) - outputs["toxicity"] == Counter(toxic_texts.items())
    assert outputs["toxicity"] - outputs["line_dedup"] == Counter(
        [(100, edge_cases[100]), (102, edge_cases[102])]
    )
    assert outputs["line_dedup"] - outputs["toxicity"] == Counter([(102, "own words")])
    assert outputs["line_dedup"] - outputs["jaccard_dedup"] == Counter(
        [(101, edge_cases[101]), (5, clean_texts[5])]
    )
    words_before, words_after = (
        sum(len((text or "").split()) for _, text in outputs[name].elements())
        for name in list(outputs)[2:]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=100)
        and max(outputs["source_mix"].values()) == 2
    )

    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.iterdir())
    decoded_df = decode(corpus_pipeline.run(spark, input_dir), load_model())
    assert (
        Counter(collect_tuples(decoded_df, "doc_id", "text")) == outputs["source_mix"]
    )
    assert len(set(checkpoint_dir.iterdir()) ^ existing_paths) == 1
    assert spark.read.parquet(f"{input_dir}/documents.parquet").count() == len(texts)


def test_very_long_text_is_not_truncated(spark, tmp_path):
    text = random_text(random.Random(1), 150_000)
    decoded_df = decode(
        corpus_pipeline.run(
            spark, write_corpus(spark, tmp_path, [(1, text)], [(1, 0)])
        ),
        load_model(),
    )
    assert set(collect_tuples(decoded_df, "doc_id", "text")) == {(1, text)}


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).count() == 0
    )

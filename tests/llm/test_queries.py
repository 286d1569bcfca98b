"""Tests for the operators with their production settings, run on the sample tables."""

import zlib
from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from clipshelf.llm import queries
from tests.helpers import assert_same_table, records, collect_tuples


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.jaccard_components, queries.JACCARD_COMPONENTS_SQL),
        (queries.benchmark_matches, queries.BENCHMARK_MATCHES_SQL),
        (queries.exact_copies, queries.EXACT_COPIES_SQL),
    ],
    ids=["url_verdicts", "jaccard_components", "benchmark_matches", "exact_copies"],
)
def test_query_matches_reference_sql(spark, sample_inputs, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{sample_inputs}/{name}.parquet").create_view(name)
        assert_same_table(
            query(spark, sample_inputs).toArrow(), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_recall_and_specificity_meet_thresholds(
    spark, large_inputs, query, kind
):
    labels = queries.read_table(spark, large_inputs, "labels")
    confusion = Counter(
        collect_tuples(
            query(spark, large_inputs).filter("held_out").join(labels, "doc_id"),
            kind,
            "predicted",
        )
    )
    assert confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) >= 0.85
    assert confusion[0, 0] / (confusion[0, 0] + confusion[0, 1]) >= 0.95


def test_scores_are_independent_of_held_out_labels_and_row_order(
    spark, sample_inputs, tmp_path
):
    docs, labels = (
        queries.read_table(spark, sample_inputs, name)
        for name in ("documents", "labels")
    )
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.drop("lang", "source").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    before, after = (
        collect_tuples(
            queries.toxicity_scores(spark, inputs), "doc_id", "held_out", "score"
        )
        for inputs in (sample_inputs, str(tmp_path))
    )
    assert before == after
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in before
    )


def test_piece_encoding_round_trips_every_document(spark, sample_inputs):
    assert collect_tuples(
        queries.piece_encoding(spark, sample_inputs).select("round_trips").distinct()
    ) == [(True,)]


def test_assigns_each_document_to_one_of_eight_balanced_shards(spark, sample_inputs):
    texts = collect_tuples(
        queries.read_table(spark, sample_inputs, "documents"), "doc_id", "text"
    )
    sharded_rows = records(
        queries.hilbert_shards(spark, sample_inputs).orderBy("doc_id")
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert [
        (row["doc_id"], row["size"], row["text_crc32"]) for row in sharded_rows
    ] == expected
    counts = Counter(row["shard"] for row in sharded_rows)
    assert (
        sorted(counts) == list(range(8))
        and max(counts.values()) - min(counts.values()) <= 1
    )

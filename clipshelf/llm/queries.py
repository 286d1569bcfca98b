"""Queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` inputs.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url), ``embeddings`` (vec_id, embedding, label) and ``benchmark`` (item_id, text).
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, crc32, size

from clipshelf.llm.copies import mark_exact_duplicates
from clipshelf.llm.embeddings import dedup_embeddings
from clipshelf.llm.jaccard import with_jaccard_components
from clipshelf.llm.lines import dedup_lines
from clipshelf.llm.mixing import plan_mix, round_robin_weights
from clipshelf.llm.pieces import decode, encode, load_model
from clipshelf.llm.quality import score_quality, train_quality
from clipshelf.llm.search import rank_documents
from clipshelf.llm.sharding import assign_shards
from clipshelf.llm.toxicity import score_toxicity, train_toxicity
from clipshelf.llm.urls import build_index, apply_url_rules
from clipshelf.sources.inputs import input_path

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# DuckDB reference implementations of the exact queries, written for clarity rather than scale.
URL_VERDICTS_SQL = (files(__package__) / "sql" / "url_verdicts.sql").read_text()
JACCARD_COMPONENTS_SQL = (
    files(__package__) / "sql" / "jaccard_components.sql"
).read_text()
BENCHMARK_MATCHES_SQL = (
    files(__package__) / "sql" / "benchmark_matches.sql"
).read_text()
EXACT_COPIES_SQL = (files(__package__) / "sql" / "exact_copies.sql").read_text()


def read_table(spark: SparkSession, inputs: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(input_path(inputs, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def read_training_labels(spark: SparkSession, inputs: str, label_col: str) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding held-out documents."""
    return (
        read_table(spark, inputs, "labels")
        .filter(~is_held_out())
        .select("doc_id", col(label_col).alias("label"))
    )


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the corpus word count, with round-robin source weights 3, 1, 2 and at most two copies."""
    return plan_mix(docs, round_robin_weights([3, 1, 2]), share=1.5, max_copies=2)


def line_dedup(spark: SparkSession, inputs: str) -> DataFrame:
    """Remove lines that duplicate an earlier line in the corpus, allowing a one-character difference."""
    deduped_df = dedup_lines(
        read_table(spark, inputs, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id", "text", size("kept_lines").alias("n_kept"), "removed_lines"
    )


def url_verdicts(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule from ``URL_RULES``. Unmatched pages are allowed."""
    index = build_index(
        spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    )
    return apply_url_rules(read_table(spark, inputs, "pages"), index).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def jaccard_components(spark: SparkSession, inputs: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 over five-word shingles."""
    components_df = with_jaccard_components(
        read_table(spark, inputs, "documents").select("doc_id", "text")
    )
    return components_df.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's toxicity score and the positions of its offending sentences."""
    docs = read_table(spark, inputs, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, read_training_labels(spark, inputs, "toxic"))
    )
    return scored_df.select("doc_id", is_held_out(), "score", "predicted", "offending")


def embedding_duplicates(spark: SparkSession, inputs: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label using a cosine similarity threshold of 0.98."""
    components_df = dedup_embeddings(read_table(spark, inputs, "embeddings"))
    return components_df.select(
        "vec_id", "n_links", "component_id", "kept", "beam", "audit_recall"
    )


def hilbert_shards(spark: SparkSession, inputs: str, num_shards: int = 8) -> DataFrame:
    """Assign each document a shard and slot along a Hilbert curve over source, language and size.

    Shards are balanced by row count, as recorded in ``law``. Assignments depend on the whole dataset rather than
    the id alone, so ``grown_shard`` (the assignment after adding one shard) is null. Null text counts as empty.
    """
    docs = read_table(spark, inputs, "documents").selectExpr(
        "doc_id",
        "source",
        "lang",
        "zeroifnull(octet_length(text)) + 1L as size",
        "zeroifnull(crc32(text)) as text_crc32",
    )
    return assign_shards(
        docs,
        ["source", "lang", "size"],
        num_shards,
        tie_breakers=["doc_id", "text_crc32"],
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def source_mix(spark: SparkSession, inputs: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan_df = plan_standard_mix(
        read_table(spark, inputs, "documents").select("doc_id", "text", "source")
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def piece_encoding(
    spark: SparkSession, inputs: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    model = load_model(model_path)
    decoded_df = decode(
        encode(read_table(spark, inputs, "documents"), model), model, name="decoded"
    )
    return decoded_df.selectExpr(
        "doc_id",
        "token_ids",
        "array_size(token_ids) as n_tokens",
        "decoded <=> text as round_trips",
    )


def quality_scores(spark: SparkSession, inputs: str) -> DataFrame:
    """Return each document's quality score and per-passage attention weights."""
    docs = read_table(spark, inputs, "documents")
    scored_df = score_quality(
        docs, train_quality(docs, read_training_labels(spark, inputs, "quality"))
    )
    return scored_df.select("doc_id", is_held_out(), "score", "predicted", "passages")


def benchmark_matches(spark: SparkSession, inputs: str) -> DataFrame:
    """Return the top 50 BM25 matches for each benchmark item, as candidates for benchmark contamination."""
    return rank_documents(
        read_table(spark, inputs, "documents"), read_table(spark, inputs, "benchmark")
    )


def exact_copies(spark: SparkSession, inputs: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id in each group as kept."""
    marked_df = mark_exact_duplicates(
        read_table(spark, inputs, "documents").select("doc_id", "text"),
        bitwise_not("doc_id"),
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")

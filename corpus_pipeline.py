"""Corpus pipeline: toxicity filtering, line deduplication, near-duplicate removal, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. Stages process full texts of
any length, return empty output for empty input, and drop input columns that are not in the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, length

from clipshelf.llm.frames import staged
from clipshelf.llm.jaccard import drop_near_duplicates
from clipshelf.llm.lines import dedup_lines
from clipshelf.llm.mixing import explode_copies
from clipshelf.llm.pieces import encode, load_model
from clipshelf.llm.queries import read_table, plan_standard_mix, read_training_labels
from clipshelf.llm.toxicity import score_toxicity, train_toxicity
from clipshelf.operators.lineage import recording_writes, release_checkpoints

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model trained on ``labels`` classifies as non-toxic, including null and empty texts.

    Predictions depend only on the text, so duplicate rows are kept or dropped together.
    """
    model = train_toxicity(docs, read_training_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, model).filter("predicted = 0").select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, drop documents that lose all their lines, and recompute ``n_chars``.

    The occurrence with the lowest document id is kept, with null ids sorted last. Null and blank texts are unchanged,
    and rows with the same id and text get the same result.
    """
    deduped_df = dedup_lines(docs).filter(
        "size(kept_lines) > 0 or size(removed_lines) = 0"
    )
    return deduped_df.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster. Documents with no words or a null id are always kept.

    The document with the lowest id is kept once, even if its row is duplicated. Texts are compared as passed in, so a
    duplicate whose shared lines were removed by the previous stage no longer matches and is kept with its unique lines.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, preserving their ids. Documents with no words are dropped."""
    return explode_copies(plan_standard_mix(docs)).select(DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ``token_ids`` and ``n_tokens``, both null for a null text."""
    encoded_df = encode(docs, load_model())
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        array_size("token_ids").alias("n_tokens"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in the shared directory for the next stage.

    After each write, the previous output and the stage's intermediate tables are deleted, so only the final output
    remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with recording_writes() as intermediate_tables:
            result_df = stage(spark, docs, sf_dir)
        previous_docs, docs = docs, staged(result_df)
        release_checkpoints(previous_docs, *intermediate_tables)
    return docs

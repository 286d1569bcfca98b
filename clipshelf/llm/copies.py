"""Exact deduplication by a tree merge of sorted digest runs, using only built-in Spark functions.

Each partition sorts its documents by digest into a run with one entry per distinct text. In round ``k`` of a
binomial tree, ``fan_in`` partitions spaced ``fan_in ** k`` apart merge their runs, keeping the smallest identifier
among equal entries. Each digest has its own root partition, so the load stays balanced through the last round,
and no partition receives more than ``fan_in`` entries for a text, however many duplicates it has.

Digests are 64-bit and can collide. A first pass over the digests alone therefore only rules out documents whose
digest is unique. The remaining candidates are merged with their full texts, and at every level two entries are
combined only if they are byte-for-byte equal.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    xxhash64,
)

from clipshelf.llm.frames import quoted, staged
from clipshelf.operators.lineage import release_checkpoints
from clipshelf.operators.skew import salted_lookup

_OUTPUT_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


def _parent_partition(num_partitions: int, span: int) -> Column:
    """Return an entry's target partition after merging subtrees of ``span`` partitions."""
    root = pmod("digest", lit(num_partitions))
    distance = pmod(col("holder") - root, lit(num_partitions))
    return pmod(root + distance - distance % span, lit(num_partitions)).cast("int")


def _merge_level(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge entries into one sorted run per ``holder`` partition. ``min`` on a struct forces sort-based aggregation."""
    return runs.groupBy("holder", *keys).agg(
        F.min("identifier").alias("identifier"), F.sum("copies").alias("copies")
    )


def tree_merge_runs(entries: DataFrame, keys: Sequence[str], fan_in: int) -> DataFrame:
    """Return the smallest ``identifier`` struct and the number of ``copies`` per key. Keys must start with ``digest``.

    The tree has one leaf per shuffle partition. The first round uses the aggregation's own shuffle, because that is
    the only exchange before which Spark partially aggregates a partition's rows into a run.
    """
    num_partitions = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leaves = entries.select(
        *keys,
        "identifier",
        spark_partition_id().alias("holder"),
        lit(1).alias("copies"),
    )
    span = fan_in
    runs = _merge_level(
        leaves.withColumn("holder", _parent_partition(num_partitions, span)), keys
    )
    while span < num_partitions:
        span *= fan_in
        runs = _merge_level(
            runs.withColumn(
                "holder", _parent_partition(num_partitions, span)
            ).repartitionById(num_partitions, "holder"),
            keys,
        )
    return runs.drop("holder")


def mark_exact_duplicates(
    docs: DataFrame,
    precedence: Column | str = "doc_id",
    fan_in: int = 4,
    digest: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group identical texts and add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to each row.

    Each group keeps the row with the smallest ``precedence``, breaking ties by smallest id; pass
    ``bitwise_not("doc_id")`` to keep the largest id. Neither ``fan_in`` nor the bigint ``digest`` affects the result.

    Texts of any length are compared in full without normalization, and null text is treated as empty. Null
    precedence sorts last. Every row counts toward ``group_size``. ``kept`` is true when ``doc_id`` equals
    ``keep_id``, so rows with the same id and text are kept or dropped together.
    """
    if fan_in < 2:
        raise ValueError("a merge needs a fan_in of at least 2")
    text = coalesce("text", lit(""))
    precedence = col(precedence) if isinstance(precedence, str) else precedence
    identifier = struct(
        precedence.isNull().alias("is_last"), precedence.alias("precedence"), "doc_id"
    )
    entries = docs.select(
        digest(text).cast("long").alias("digest"),
        text.alias("text"),
        identifier.alias("identifier"),
    )

    shared_digests = staged(
        tree_merge_runs(entries, ["digest"], fan_in).filter("copies > 1")
    )
    candidates = salted_lookup(
        entries,
        shared_digests.select("digest"),
        ["digest"],
        ["identifier"],
        "semi",
        census=shared_digests,
        weight="copies",
    )
    groups = staged(
        tree_merge_runs(candidates, ["digest", "text"], fan_in).selectExpr(
            "sha2(text, 256) as text_sha256", "identifier.doc_id as keep_id", "copies"
        )
    )
    release_checkpoints(shared_digests)

    # Alias input columns by position to avoid name collisions and let Spark prune unused ones, such as the text.
    input_columns = docs.drop(*_OUTPUT_COLUMNS).columns
    aliased_columns = (
        col(quoted(name)).alias(f"_{index}") for index, name in enumerate(input_columns)
    )
    hashed_docs = docs.select(
        *aliased_columns, "doc_id", sha2(text, 256).alias("text_sha256")
    )
    joined = salted_lookup(
        hashed_docs, groups, ["text_sha256"], ["doc_id"], census=groups, weight="copies"
    )
    return joined.withColumn(
        "keep_id", expr("if(copies is null, doc_id, keep_id)")
    ).select(
        *(col(f"_{index}").alias(name) for index, name in enumerate(input_columns)),
        "keep_id",
        expr("coalesce(copies, 1L) as group_size"),
        expr("doc_id <=> keep_id as kept"),
        "text_sha256",
    )

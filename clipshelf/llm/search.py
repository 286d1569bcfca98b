"""Exact top-k BM25 search using ball trees.

A score is the inner product of a query's term weights and a document's saturated term frequencies. Queries are
processed in blocks of bounded size. For each block, a single scan converts every document to a sparse vector over
the block's vocabulary, and Spark aggregates corpus statistics from those vectors. Each task then builds a tree for
one shard of vectors at a time and runs every query against it. Document text is never shuffled, and tasks emit
only their top matches for each query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    regexp_extract_all,
    size,
    zeroifnull,
)

from clipshelf.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    segment_ids,
    find_runs,
    iter_slices,
    to_bytes,
)
from clipshelf.llm.ball_tree import SparseVectors, search_top_k, build_tree
from clipshelf.llm.frames import lower_ascii, staged, use_small_batches
from clipshelf.operators.lineage import release_checkpoints
from clipshelf.operators.ordered import running_totals_by_order
from clipshelf.operators.picks import top_n_per_key

# Terms are delimited by ASCII controls, spaces and punctuation. _IS_TERM_BYTE is the byte-level equivalent.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_IS_TERM_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_LOWER_BYTE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as fixed-point integers, to keep scores exact: ``k1`` in tenths and ``b`` in hundredths."""

    k1: int = 20
    b: int = 50

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError("k1 must not be negative, and b must lie from 0 to 100")


@dataclass(frozen=True)
class SearchLimits:
    """Memory limits for the search. They do not affect results.

    A block holds at most ``block_terms`` query terms plus one query, which bounds the data collected or broadcast
    at a time. A tree holds at most ``shard_entries`` (document, term) pairs plus one Arrow batch.
    """

    block_terms: int = 100_000
    shard_entries: int = 1_500_000
    leaf_rows: int = 32


class _CorpusStatistics(NamedTuple):
    """The number of ``documents`` with terms, their total ``length``, and the IDF ``weights`` of a block's terms."""

    documents: int
    length: int
    weights: np.ndarray


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """Assign a unique ``query`` id and a ``block`` to each ``item_id`` that has ``terms``."""
    terms_df = queries.select(
        "item_id",
        explode(regexp_extract_all("text", lit(_TERM_PATTERN), 0)).alias("term"),
    )
    items_df = terms_df.groupBy("item_id").agg(
        collect_set(lower_ascii(col("term"))).alias("terms")
    )
    cumulative_df = running_totals_by_order(
        items_df.withColumn("size", size("terms")), [], ["item_id"], ["size"]
    )
    return staged(
        cumulative_df.selectExpr(
            "item_id",
            "terms",
            "size_before as query",
            f"size_before div {block_terms} as block",
        )
    )


def _count_terms(texts: pa.Array, vocabulary: pa.Array) -> pa.RecordBatch:
    """Return each text's ``length`` in terms, and the ids and ``counts`` of its in-vocabulary ``terms``."""
    data, bounds = to_bytes(texts)
    term_mask = _IS_TERM_BYTE[data]
    spans = find_runs(term_mask, bounds)
    terms = from_bytes(
        _LOWER_BYTE[data[term_mask]], lengths_to_offsets(spans.ends - spans.starts)
    )
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    doc_term_keys, counts = np.unique(
        (segment_ids(spans.bounds) * len(vocabulary) + term_ids)[term_ids >= 0],
        return_counts=True,
    )
    offsets = np.searchsorted(
        doc_term_keys, np.arange(len(texts) + 1) * len(vocabulary)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "length": np.diff(spans.bounds),
            "terms": pa.ListArray.from_arrays(
                offsets, (doc_term_keys % len(vocabulary)).astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Apply ``_count_terms`` to every document, dropping documents with no terms."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        vocabulary.cast(pa.binary())
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pa.concat_batches(
                [
                    _count_terms(texts, broadcast_vocab.value)
                    for texts in iter_slices(batch["text"])
                ]
            )
            yield counts.append_column("doc_id", batch["doc_id"])

    schema = "length long, terms array<int>, counts array<int>, doc_id long"
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .mapInArrow(count_partition, schema)
        .filter("length > 0")
    )


def _compute_statistics(
    term_counts_df: DataFrame, vocab_size: int
) -> _CorpusStatistics:
    num_docs, total_length = term_counts_df.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    doc_freq_df = (
        term_counts_df.select(explode("terms").alias("term")).groupBy("term").count()
    )
    idf = doc_freq_df.selectExpr(
        "term", f"floor(1000 * ln({2 * num_docs + 2}D / (2 * count + 1))) as weight"
    ).toArrow()
    weights = np.zeros(vocab_size, np.int64)
    weights[idf["term"].to_numpy()] = idf["weight"].to_numpy()
    return _CorpusStatistics(num_docs, total_length, weights)


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_entries: int
) -> Iterator[pa.RecordBatch]:
    """Combine batches into shards of about ``shard_entries`` entries, sorted so row order matches id order."""
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch)
        num_entries += len(batch["terms"].flatten())
        if num_entries >= shard_entries:
            yield pa.concat_batches(buffer).sort_by("doc_id")
            buffer, num_entries = [], 0
    if num_entries:
        yield pa.concat_batches(buffer).sort_by("doc_id")


def _saturate_term_frequencies(
    shard: pa.RecordBatch, stats: _CorpusStatistics, params: Bm25Params
) -> SparseVectors:
    """Build document vectors of saturated term frequencies, ``tf / (tf + length_norm)``, in millionths."""
    # Use Python integers because document length times document count can overflow 64 bits.
    relative_length = (
        params.b
        * stats.documents
        * shard["length"].to_numpy().astype(object)
        // stats.length
    )
    length_norm = params.k1 * (100 - params.b + relative_length.astype(np.int64))
    sizes = shard["terms"].value_lengths().to_numpy()
    terms, counts = (
        shard[name].flatten().to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    return SparseVectors(
        terms,
        1_000_000_000 * counts // (1000 * counts + np.repeat(length_norm, sizes)),
        lengths_to_offsets(sizes),
    )


def _search_shards(
    shards: Iterator[pa.RecordBatch],
    queries: dict[int, np.ndarray],
    stats: _CorpusStatistics,
    top_k: int,
    params: Bm25Params,
    leaf_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's top documents per query, using scores from earlier shards to prune later ones."""
    top_scores = {query_id: np.zeros(0, np.int64) for query_id in queries}
    query_vector = np.zeros_like(stats.weights)
    for shard in shards:
        root = build_tree(
            _saturate_term_frequencies(shard, stats, params),
            len(query_vector),
            leaf_rows,
        )
        matches = []
        for query_id, terms in queries.items():
            query_vector[terms] = stats.weights[terms]
            min_score = (
                int(top_scores[query_id][0])
                if len(top_scores[query_id]) == top_k
                else 1
            )
            rows, scores, _ = search_top_k(root, terms, query_vector, top_k, min_score)
            query_vector[terms] = 0
            top_scores[query_id] = np.sort(
                np.concatenate([top_scores[query_id], scores])
            )[-top_k:]
            matches.append((np.full(len(rows), query_id), rows, scores))
        query_ids, rows, scores = map(np.concatenate, zip(*matches))
        yield pa.record_batch(
            {"query": query_ids, "doc_id": shard["doc_id"].take(rows), "score": scores}
        )


def _rank_block(
    docs: DataFrame,
    block: pa.Table,
    top_k: int,
    params: Bm25Params,
    limits: SearchLimits,
) -> DataFrame:
    """Return the ``top_k`` ranked documents for each ``query`` in a block."""
    term_lists = block["terms"].combine_chunks()
    encoded = term_lists.flatten().dictionary_encode()
    term_ids = np.split(
        encoded.indices.to_numpy().astype(np.int64),
        np.cumsum(term_lists.value_lengths())[:-1],
    )
    queries = dict(zip(block["query"].to_pylist(), term_ids))

    term_counts_df = staged(_term_counts(docs, encoded.dictionary))
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (queries, tuple(_compute_statistics(term_counts_df, len(encoded.dictionary))))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_terms, stats = broadcast_state.value
        shards = _iter_shards(batches, limits.shard_entries)
        return _search_shards(
            shards,
            query_terms,
            _CorpusStatistics(*stats),
            top_k,
            params,
            limits.leaf_rows,
        )

    matches_df = term_counts_df.filter("size(terms) > 0").mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    ranked_df = staged(
        top_n_per_key(
            matches_df,
            ["query"],
            [desc("score"), asc_nulls_last("doc_id")],
            top_k,
            "rank",
        )
    )
    release_checkpoints(term_counts_df)
    return ranked_df


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top_k: int = 50,
    params: Bm25Params = Bm25Params(),
    limits: SearchLimits = SearchLimits(),
) -> DataFrame:
    """Return the ``top_k`` documents for each query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``queries`` must have ``item_id`` and ``text`` columns. Terms are runs of ASCII letters, digits and non-ASCII
    characters, with only A-Z lowercased. Given N documents with terms, a term with document frequency df has weight
    ``floor(1000 ln((2N + 2) / (2df + 1)))``. The score is the sum, over the query's distinct terms, of the weight
    times ``tf / (tf + k1 (1 - b + b length / mean length))`` in millionths, each rounded down. Only positive scores
    are returned. Ties are broken by ascending id, nulls last.

    Text is never truncated. Queries and documents with null text or no terms never match. Rows in ``docs`` are not
    deduplicated. Query rows with the same id, including null, are merged into one query with the union of their
    terms. Other columns are ignored, and the result is empty if either input is empty.
    """
    if min(top_k, limits.block_terms, limits.shard_entries, limits.leaf_rows) < 1:
        raise ValueError("the count and all limits must be at least 1")
    spark = docs.sparkSession
    use_small_batches(spark)
    query_blocks_df = _assign_query_blocks(queries, limits.block_terms)
    rankings = [
        _rank_block(
            docs,
            query_blocks_df.filter(col("block") == block_id).drop("item_id").toArrow(),
            top_k,
            params,
            limits,
        )
        for (block_id,) in query_blocks_df.select("block").distinct().collect()
    ]
    empty_df = spark.createDataFrame(
        [], "query long, doc_id long, score long, rank int"
    ).limit(0)
    ranked_df = reduce(DataFrame.unionByName, rankings, empty_df)
    return ranked_df.join(query_blocks_df, "query").select(
        "item_id", "rank", "doc_id", "score"
    )

"""Build each document's set of word shingles, globally ordered by ascending document frequency.

The corpus is hash-partitioned into blocks of a few megabytes. Each block sends partial counts of its distinct
shingles (a report) to the counting buckets, packed as one row per bucket, and receives the global totals of those
that occur more than once (an answer). A very frequent shingle therefore costs only one entry per block, while the
vast majority, which occur once, are counted but never stored. If there are too many blocks for one bucket's task,
counts are tree-aggregated over regions of blocks and the totals are propagated back down.

Counters are keyed by a truncated hash. A collision inflates a shingle's frequency equally for all documents, so
it changes the ordering but not the results.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from clipshelf.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    find,
    from_bytes,
    hash_spans,
    is_space,
    mix64,
    segment_ids,
    segment_positions,
    find_runs,
    to_bytes,
)
from clipshelf.llm.frames import digest128, staged, use_small_batches

_BLOCK_BYTES = 4 << 20
_FAN_IN = 1 << 18
_LEVEL_SHIFT = 56
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_COUNT_SCHEMA = "bucket long, block long, keys binary, counts binary"
_SET_SCHEMA = "doc_id long, text_digest binary, n_shingles long, set_digest binary, leader long, tokens array<long>"


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text offsets."""
    data, text_bounds = to_bytes(texts)
    words = find_runs(~is_space(data), text_bounds)

    # Zero-pad each text so that one shorter than the shingle width yields a single shingle without special-casing.
    padded_hashes = np.zeros(len(words.starts) + width * len(texts), np.uint64)
    positions = np.arange(len(words.starts)) + width * segment_ids(words.bounds)
    padded_hashes[positions] = hash_spans(_LOWER_CASE[data], words.starts, words.ends)
    rolling_hashes = padded_hashes.copy()
    for step in range(1, width):
        rolling_hashes[:-step] = (
            rolling_hashes[:-step] * GOLDEN_RATIO_64 + padded_hashes[step:]
        )

    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    hashes = mix64(
        rolling_hashes[
            np.repeat(words.bounds[:-1] + width * np.arange(len(texts)), shingle_counts)
            + segment_positions(shingle_counts)
        ]
    )
    bounds = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(bounds):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[bounds] = True
    return hashes[is_first[:-1]], lengths_to_offsets(is_first)[bounds]


def _counter_keys(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its key within the bucket into the low 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32 << 32) | hashes.astype(
        np.uint32
    )


def _pack_counts(
    bucket_ids: np.ndarray,
    block_ids: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    bounds: np.ndarray,
) -> pa.Table:
    counts = np.minimum(counts, np.iinfo(np.uint32).max)
    packed_columns = (
        from_bytes(values.astype(np.uint32), bounds) for values in (keys, counts)
    )
    table = pa.table(
        [bucket_ids, block_ids, *packed_columns],
        names=["bucket", "block", "keys", "counts"],
    )
    return table.filter(np.diff(bounds) > 0)


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    (keys, bounds), (counts, _) = (
        to_bytes(table[name].combine_chunks()) for name in ("keys", "counts")
    )
    return keys.view(np.uint32), counts.view(np.uint32), bounds // 4


def _deduplicate_rows(table: pa.Table) -> pa.Table:
    indexed = table.select(["doc_id", "text_digest"]).append_column(
        "row", pa.array(np.arange(len(table)))
    )
    first_rows = indexed.group_by(
        ["doc_id", "text_digest"], use_threads=False
    ).aggregate([("row", "min")])
    return table if len(first_rows) == len(table) else table.take(first_rows["row_min"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch before the shuffle, since duplicate rows hash to the same block and would skew it."""
    for batch in batches:
        yield from _deduplicate_rows(pa.table(batch)).to_batches()


def _count_block_shingles(block: pa.Table, width: int, num_buckets: int) -> pa.Table:
    """Count the document frequency of each distinct shingle within a block."""
    hashes, _ = shingle_sets(_deduplicate_rows(block)["text"].combine_chunks(), width)
    counter_keys, counts = np.unique(
        _counter_keys(hashes, num_buckets), return_counts=True
    )
    bucket_ids, lengths = np.unique(
        (counter_keys >> 32).astype(np.int64), return_counts=True
    )
    return _pack_counts(
        bucket_ids,
        np.full(len(bucket_ids), block["block"][0].as_py()),
        counter_keys,
        counts,
        lengths_to_offsets(lengths),
    )


def _sum_bucket_counts(reports: pa.Table) -> pa.Table:
    """Sum a bucket's partial counts and return, for each block, the totals of its shingles that exceed 1."""
    keys, counts, bounds = _unpack_counts(reports)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts)[key_indices]
    is_shared = totals > 1
    bucket_ids, block_ids = (reports[name].to_numpy() for name in ("bucket", "block"))
    return _pack_counts(
        bucket_ids,
        block_ids,
        keys[is_shared],
        totals[is_shared],
        lengths_to_offsets(is_shared)[bounds],
    )


def _merge_region_counts(reports: pa.Table) -> pa.Table:
    """Merge a region's partial counts for one bucket into a single row, using the region id as its ``block``."""
    keys, counts, _ = _unpack_counts(reports)
    keys, key_indices = np.unique(keys, return_inverse=True)
    bucket_id, region_id = (
        reports[name].to_numpy()[:1] for name in ("bucket", "region")
    )
    return _pack_counts(
        bucket_id,
        region_id,
        keys,
        np.bincount(key_indices, counts),
        np.array([0, len(keys)]),
    )


def _distribute_region_totals(reports: pa.Table, answer: pa.Table) -> pa.Table:
    """Distribute a region's totals for one bucket (``answer``) to the blocks that contain those shingles."""
    (keys, _, bounds), (shared_keys, totals, _) = _unpack_counts(
        reports
    ), _unpack_counts(answer)
    shared_indices, total_indices = find(shared_keys, keys)
    bucket_ids, block_ids = (reports[name].to_numpy() for name in ("bucket", "block"))
    return _pack_counts(
        bucket_ids,
        block_ids,
        keys[shared_indices],
        totals[total_indices],
        np.searchsorted(shared_indices, bounds),
    )


def _aggregate_counts(reports: DataFrame, num_blocks: int) -> DataFrame:
    """Tree-aggregate partial counts into global totals for each block, merging at most ``_FAN_IN`` blocks per task."""
    if num_blocks <= _FAN_IN:
        return reports.groupBy("bucket").applyInArrow(_sum_bucket_counts, _COUNT_SCHEMA)
    regions_df = staged(reports.withColumn("region", expr(f"block div {_FAN_IN}")))
    merged_df = staged(
        regions_df.groupBy("bucket", "region").applyInArrow(
            _merge_region_counts, _COUNT_SCHEMA
        )
    )
    region_totals = _aggregate_counts(merged_df, -(-num_blocks // _FAN_IN)).groupBy(
        "bucket", "block"
    )
    return (
        regions_df.groupBy("bucket", "region")
        .cogroup(region_totals)
        .applyInArrow(_distribute_region_totals, _COUNT_SCHEMA)
    )


def _min_id_per_digest(ids: pa.Array, digests: pa.Array) -> pa.ChunkedArray:
    """Return, for each row, the minimum id among rows with the same digest."""
    min_ids = (
        pa.table({"id": ids, "digest": digests})
        .group_by("digest", use_threads=False)
        .aggregate([("id", "min")])
    )
    return min_ids["id_min"].take(pc.index_in(digests, min_ids["digest"]))


def _build_block_sets(
    block: pa.Table,
    global_counts: pa.Table,
    width: int,
    num_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    """Build a block's shingle sets. Each token is a shingle hash with its log-scaled frequency in the top byte."""
    block = _deduplicate_rows(block)
    global_counts = global_counts.sort_by("bucket")
    keys, totals, bucket_bounds = _unpack_counts(global_counts)
    counter_keys = (
        global_counts["bucket"].to_numpy().astype(np.uint64)[segment_ids(bucket_bounds)]
        << 32
        | keys
    )

    hashes, bounds = shingle_sets(block["text"].combine_chunks(), width)
    shared_indices, total_indices = find(
        counter_keys, _counter_keys(hashes, num_buckets)
    )
    freq_levels = (3 * np.log2(totals[total_indices])).astype(np.uint64)
    tokens = (
        freq_levels << _LEVEL_SHIFT | hashes[shared_indices] >> (64 - _LEVEL_SHIFT)
    ).astype(np.int64)

    sizes = np.diff(bounds)
    shared_sizes = np.diff(np.searchsorted(shared_indices, bounds))
    is_candidate = (
        shared_sizes * threshold.denominator >= sizes * threshold.numerator
    ) & (sizes > 0)
    candidate_ids = pc.if_else(is_candidate, block["doc_id"].combine_chunks(), None)
    digests = pa.array(
        [xxhash.xxh3_128_digest(hashes[start:end]) for start, end in pairwise(bounds)],
        pa.binary(),
    )
    leaders = pc.if_else(
        candidate_ids.is_valid(), _min_id_per_digest(candidate_ids, digests), None
    )
    is_leader = pc.equal(candidate_ids, leaders).fill_null(False).to_numpy()
    tokens = tokens[np.repeat(is_leader, shared_sizes)]
    token_bounds = lengths_to_offsets(shared_sizes * is_leader)
    for start, end in pairwise(token_bounds):
        tokens[start:end].sort()
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text_digest": block["text_digest"],
            "n_shingles": sizes,
            "set_digest": digests,
            "leader": leaders,
            "tokens": pa.ListArray.from_arrays(token_bounds, tokens),
        }
    )


def build_ordered_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return ``n_shingles``, ``set_digest``, ``leader`` and ``tokens`` per distinct ``doc_id`` and ``text_digest``.

    Tokens represent the shingles shared with other documents, sorted in the global order. They are populated only
    for leaders (the lowest id with a given shingle set in a block), so duplicates count once per block downstream.
    ``leader`` is null if the document has no shingles, a null id, or a shared shingle fraction below ``threshold``.
    """
    use_small_batches(docs.sparkSession)
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length("text")) + 64)).first()[0] or 0
    num_blocks = max(
        total_bytes // _BLOCK_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    num_buckets = num_blocks // 2 + 1

    def assign_blocks() -> DataFrame:
        return (
            docs.select(
                col("doc_id").cast("long"),
                digest128("text").alias("text_digest"),
                "text",
            )
            .mapInArrow(
                _deduplicate_batches, "doc_id long, text_digest binary, text string"
            )
            .withColumn(
                "block", pmod(xxhash64("doc_id", "text_digest"), lit(num_blocks))
            )
        )

    partial_counts_df = (
        assign_blocks()
        .groupBy("block")
        .applyInArrow(
            lambda block: _count_block_shingles(block, width, num_buckets),
            _COUNT_SCHEMA,
        )
    )
    cogrouped = (
        assign_blocks()
        .groupBy("block")
        .cogroup(_aggregate_counts(partial_counts_df, num_blocks).groupBy("block"))
    )
    return cogrouped.applyInArrow(
        lambda block, totals: _build_block_sets(
            block, totals, width, num_buckets, threshold
        ),
        _SET_SCHEMA,
    )

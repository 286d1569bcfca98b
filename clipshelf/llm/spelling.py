"""Group spelling variants in a corpus with a pivotal q-gram similarity join; see ``pivots`` for the index.

Spark counts words and bigrams, partitions the index's posting lists across tasks, and aggregates the partial
results per word. Oversized posting lists are split before the shuffle. Word pairs are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, length, make_valid_utf8, when

from clipshelf.llm.arrays import lengths_to_offsets, from_bytes, find_runs, to_bytes
from clipshelf.llm.frames import staged, use_small_batches
from clipshelf.llm.pivots import (
    BIGRAM_BUCKETS,
    IndexEntries,
    Words,
    split_entries,
    build_index_entries,
    find_similar_pairs,
    compute_prefixes,
)
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import release_checkpoints
from clipshelf.operators.ordered import with_increasing_id
from clipshelf.operators.skew import salted_lookup

SpellingNormalizer = Callable[[pa.Array, pa.ListArray], pa.Array]
"""Maps document ids and per-document word lists to a flat array of the words to count."""

# In UTF-8 the characters from U+00C0 to U+00FF are exactly those that start with this byte.
_LATIN_LEAD_BYTE = 0xC3
_LOWER_LETTER = np.array(
    [byte | 0x20 if bytes([byte]).isalpha() else 0 for byte in range(256)], np.uint8
)

_MAX_BUFFERED_ROWS = 1_000_000
_ENTRY_SCHEMA = "word string, word_id long, level long, key long, length int, head int, tail int, limit int"


def _extract_latin_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = to_bytes(texts)
    is_accented = data == _LATIN_LEAD_BYTE
    is_accented[1:] |= is_accented[:-1]
    letters = np.where(is_accented, data, _LOWER_LETTER[data])
    is_letter = letters != 0
    spans = find_runs(is_letter, offsets)
    words = from_bytes(
        letters[is_letter], lengths_to_offsets(spans.ends - spans.starts)
    ).view(pa.string())
    return pa.ListArray.from_arrays(spans.bounds.astype(np.int32), words)


def _sum_word_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
    grouped = pa.Table.from_struct_array(pa.chunked_array(partial_counts)).group_by(
        "values", use_threads=False
    )
    return (
        grouped.aggregate([("counts", "sum")])
        .rename_columns({"values": "word", "counts_sum": "n"})
        .to_batches()
    )


def count_words(
    docs: DataFrame, normalizer: SpellingNormalizer | None = None
) -> DataFrame:
    """Return partial counts ``n`` for each ``word``; a word may have several rows that still need to be summed.

    Words are runs of ASCII letters and U+00C0 to U+00FF in the full text, with A to Z lowercased. ``normalizer``
    may rewrite them before counting. Null or empty texts have no words; duplicate rows are counted again.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in batches:
            words = _extract_latin_words(batch["text"])
            partial_counts.append(
                pc.value_counts(
                    normalizer(batch["doc_id"], words)
                    if normalizer
                    else words.flatten()
                )
            )
            if sum(map(len, partial_counts)) > _MAX_BUFFERED_ROWS:
                yield from _sum_word_counts(partial_counts)
                partial_counts = []
        if any(map(len, partial_counts)):
            yield from _sum_word_counts(partial_counts)

    use_small_batches(docs.sparkSession)
    return docs.select("doc_id", make_valid_utf8("text").alias("text")).mapInArrow(
        count_partition, "word string, n long"
    )


def _count_bigrams(vocabulary: DataFrame) -> np.ndarray:
    """Count the vocabulary's bigrams per bucket. The result has a fixed size regardless of the alphabet."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(Words.of(batch["word"]).bigrams()[1])
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    buckets = (
        vocabulary.select("word")
        .mapInArrow(count_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(BIGRAM_BUCKETS, np.int64)
    frequencies[buckets[0].to_numpy()] = buckets[1].to_numpy()
    return frequencies


def _entries_to_batch(entries: IndexEntries, words: pa.RecordBatch) -> pa.RecordBatch:
    row, key, *position_columns = entries
    entry_words = words.select(["word", "word_id", "level"]).take(row)
    columns = [
        *entry_words.columns,
        key,
        *(column.astype(np.int32) for column in position_columns),
    ]
    return pa.record_batch(
        columns, [*entry_words.column_names, *IndexEntries._fields[1:]]
    )


def _batch_to_entries(batch: pa.RecordBatch) -> tuple[IndexEntries, Words]:
    columns = (
        batch[name].to_numpy().astype(np.int64) for name in IndexEntries._fields[1:]
    )
    return IndexEntries(np.arange(len(batch)), *columns), Words.of(batch["word"])


def _build_index(vocabulary: DataFrame) -> DataFrame:
    frequencies = _count_bigrams(vocabulary)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words.of(batch["word"])
            prefixes = compute_prefixes(words, frequencies)
            batch_with_level = batch.append_column(
                "level", pa.array(prefixes.levels[:, -1])
            )
            yield _entries_to_batch(
                build_index_entries(words, prefixes), batch_with_level
            )

    return vocabulary.select("word", "word_id").mapInArrow(
        index_partition, _ENTRY_SCHEMA
    )


def _split_long_posting_lists(entries: DataFrame, longest_list: int) -> DataFrame:
    """Split oversized posting lists until they fit or only one character varies (roughly an alphabet's worth of words)."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _entries_to_batch(split_entries(*_batch_to_entries(batch)), batch)
            for batch in batches
        )

    finished_dfs = []
    while True:
        list_sizes = entries.filter("length - head - tail > 1").groupBy("key").count()
        oversized = staged(list_sizes.filter(col("count") > longest_list))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs, entries)
        joined = staged(
            salted_lookup(
                entries,
                oversized,
                ["key"],
                ["word_id"],
                census=oversized,
                weight="count",
            )
        )
        finished_dfs.append(joined.filter("count is null").drop("count"))
        entries = joined.filter("count is not null").mapInArrow(
            split_partition, _ENTRY_SCHEMA
        )


def _rebatch_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no posting list spans two batches."""
    pending = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def _count_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's neighbour count and lowest neighbour id within the given posting lists."""
    for batch in _rebatch_by_key(batches):
        ids = batch["word_id"].to_numpy()
        ranks = np.argsort(np.lexsort([ids, batch["level"].to_numpy()]))
        counts = np.zeros_like(ids)
        best_ids = np.full_like(ids, np.iinfo(ids.dtype).max)
        for pair in find_similar_pairs(*_batch_to_entries(batch), ranks):
            for rows, neighbour_rows in (pair, pair[::-1]):
                np.add.at(counts, rows, 1)
                np.minimum.at(best_ids, rows, ids[neighbour_rows])
        yield pa.record_batch(
            {"word_id": ids, "n_near": counts, "best": best_ids}
        ).filter(counts > 0)


def _with_roots(forms: DataFrame) -> DataFrame:
    """Add the ``root`` at the end of each word's chain of forms, if it has one, using pointer jumping."""
    roots = forms.filter("form is not null").selectExpr("word", "form as root")
    changed = True
    while changed:
        joined = salted_lookup(roots, roots.toDF("root", "next"), ["root"], ["word"])
        observation, previous_roots = Observation(), roots
        joined = joined.observe(observation, count("next").alias("moved"))
        roots = staged(joined.selectExpr("word", "coalesce(next, root) as root"))
        changed = observation.get["moved"] > 0
        release_checkpoints(previous_roots)
    return lookup(forms, roots, ["word"])


def group_spellings(
    counts: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    longest_list: int = 200_000,
) -> DataFrame:
    """Map each distinct word to the spelling it is a variant of, given rows of ``word`` and count ``n``.

    Words are kept if they have at least ``min_length`` code points and a total ``n`` of at least ``min_count``.
    Neighbours are words at Levenshtein distance 1, in code points; ``n_near`` is a word's neighbour count. ``form``
    is its most frequent neighbour, with ties broken by code point order, provided that neighbour's count ``form_n``
    is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the end of the chain of forms, or the
    word itself. ``longest_list`` limits the size of the posting lists a task holds and does not affect the result.

    Words may have any length and script. Null words, null counts and extra columns are ignored. Duplicate rows are
    summed, and empty input gives empty output.
    """
    if min_length < 4 or min_count < 1 or dominance <= 1:
        raise ValueError(
            "needs a min_length of at least 4, a min_count of at least 1 and a dominance above 1"
        )
    use_small_batches(counts.sparkSession)
    totals = counts.groupBy(make_valid_utf8("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    totals = totals.filter((length("word") >= min_length) & (col("n") >= min_count))
    vocabulary = staged(with_increasing_id(totals, [desc("n"), "word"], "word_id"))

    neighbours = (
        _split_long_posting_lists(_build_index(vocabulary), longest_list)
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(_count_neighbours, "word_id long, n_near long, best long")
        .groupBy("word_id")
        .agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    )
    candidates = vocabulary.selectExpr("word_id as best", "word as form", "n as form_n")
    is_variant = col("form_n") >= col("n") * dominance
    forms = lookup(vocabulary.join(neighbours, "word_id"), candidates, ["best"]).select(
        "word",
        "n_near",
        *(when(is_variant, col(name)).alias(name) for name in ("form", "form_n")),
    )
    return lookup(vocabulary, _with_roots(staged(forms)), ["word"]).selectExpr(
        "word",
        "form",
        "coalesce(root, word) as root",
        "n",
        "zeroifnull(n_near) as n_near",
        "form_n",
    )

"""Allow or block URLs using a sorted, memory-mapped index of rule digests.

Millions of rules are too many to hold as a dictionary in every Python worker. Instead, Spark sorts the rules by
their 64-bit xxHash and writes them as Arrow files. Each executor fetches the files once, and its workers share the
memory pages that their binary searches touch. The URLs are never shuffled.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from clipshelf.llm.arrays import segment_positions
from clipshelf.llm.frames import staged
from clipshelf.operators.lineage import new_scratch_dir
from clipshelf.sources.files import glob_descending

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class RuleIndex(NamedTuple):
    """The index's file names and the distinct (host label count, path length) pairs of its rules."""

    files: list[str]
    shapes: list[list[int]]


def _lowercase_host(host: Column) -> Column:
    return translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _serialize_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's rules as an Arrow IPC stream with a single batch."""
    if batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(batches))
        yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})


def build_index(rules: DataFrame, segment_rules: int = 2_000_000) -> RuleIndex:
    """Index rules with a ``host``, ``path`` and ``verdict`` (allow or block) for use in this Spark application.

    Rules with no host or any other verdict are ignored. A path must be empty or start with a slash; a null path
    is treated as empty and matches every path. If rules differ only in their verdict, block takes precedence.
    """
    spark = rules.sparkSession
    rules = staged(
        rules.select(
            _lowercase_host(col("host")).alias("host"),
            expr("coalesce(path, '') as path"),
            "verdict",
        )
        .filter("host != '' and not contains(host, '/') and left(path, 1) in ('', '/')")
        .filter("verdict in ('allow', 'block')")
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    shapes = rules.groupBy(size(split("host", r"\.")), length("path")).count().collect()

    # The text format writes a value's bytes unchanged; Arrow stops reading before the trailing line feed.
    index_dir = new_scratch_dir(spark)
    (
        rules.selectExpr(
            "concat(host, path) as rule", "xxhash64(rule) as digest", "verdict"
        )
        .repartitionByRange(
            sum(shape["count"] for shape in shapes) // segment_rules + 1, "digest"
        )
        .sortWithinPartitions("digest")
        .mapInArrow(_serialize_segment, "content binary")
        .selectExpr("string(content)")
        .write.text(index_dir, compression="none")
    )
    paths = list(glob_descending(spark, f"{index_dir}/part-*")) if shapes else []
    for path in paths:
        spark.sparkContext.addFile(path)
    return RuleIndex(
        [path.rpartition("/")[2] for path in paths],
        sorted(list(shape[:2]) for shape in shapes),
    )


def probe_segment(
    segment: pa.RecordBatch, digests: np.ndarray, strings: pa.Array
) -> pa.Table:
    """Return the ``rule`` and ``verdict`` for each ``candidate`` found in the segment.

    Digests can collide, so every rule with a matching digest is compared with the full candidate string.
    """
    keys = segment["digest"].to_numpy()
    starts = np.searchsorted(keys, digests, "left")
    match_counts = np.searchsorted(keys, digests, "right") - starts
    candidates = np.repeat(np.arange(len(digests)), match_counts)
    hits = pa.table(
        segment.take(starts[candidates] + segment_positions(match_counts))
    ).append_column("candidate", pa.array(candidates))
    return hits.filter(pc.equal(hits["rule"], strings.take(candidates)))


def _match_longest_rules(files: Sequence[str], candidates: pa.Array) -> pa.Array:
    """Return the longest matching rule and its verdict for each candidate list. Ties go to the later candidate."""
    strings, digests = candidates.flatten().flatten()
    segments = (
        pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name))).read_next_batch()
        for name in files
    )
    hits = pa.concat_tables(
        probe_segment(segment, digests.to_numpy(), strings) for segment in segments
    )
    hits = hits.take(
        np.lexsort(
            [hits["candidate"].to_numpy(), pc.utf8_length(hits["rule"]).to_numpy()]
        )
    )

    best_idx = np.full(len(candidates), -1)
    rows = pc.list_parent_indices(candidates).to_numpy()
    np.maximum.at(best_idx, rows[hits["candidate"].to_numpy()], np.arange(len(hits)))
    best_hits = hits.take(pa.array(best_idx, mask=best_idx < 0))
    return pc.make_struct(
        best_hits["rule"], best_hits["verdict"], field_names=["rule", "verdict"]
    ).combine_chunks()


def apply_url_rules(
    pages: DataFrame,
    index: RuleIndex,
    url_col: str = "url",
    default_verdict: str = "allow",
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's URL, the matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` to a slash, ``?``, ``#`` or the end, with A to Z lowercased, and the path
    from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without ``://``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule wins; ties go to the longer host.
    If none matches, the rule is null and the verdict is ``default_verdict``. Rows are evaluated independently.
    """
    url_parts = [
        regexp_extract(coalesce(url_col, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    ]
    pages = pages.withColumns(
        {"host": _lowercase_host(url_parts[0]), "path": url_parts[1]}
    )
    if not index.files:
        return pages.withColumns(
            {"rule": lit(None).cast("string"), "verdict": lit(default_verdict)}
        )

    def truncate_to_shape(shape: Column) -> Column:
        return concat(
            call_function("substring_index", "host", lit("."), -shape[0]),
            left("path", shape[1]),
        )

    @arrow_udf("rule string, verdict string")
    def longest_rule_udf(candidates: pa.Array) -> pa.Array:
        return _match_longest_rules(index.files, candidates)

    lookup_keys = array_distinct(transform(lit(index.shapes), truncate_to_shape))
    best_match = longest_rule_udf(
        transform(lookup_keys, lambda key: struct(key, xxhash64(key)))
    )
    return pages.withColumns(
        {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default_verdict)),
        }
    )

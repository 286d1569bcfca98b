"""Parallel reader for multiline CSV files of any size.

Spark reads a file with quoted line breaks in a single task, because a task starting mid-file cannot know whether it is
inside quotes. This reader resolves the quote state after splitting:

1. Spark's text source splits files into byte ranges, and tasks pack their lines into chunks. For each possible start
   state (inside or outside quotes), they compute the chunk's end state and the number of records that begin in it.
2. A prefix scan over this metadata, one narrow row per few megabytes, resolves each chunk's actual start state and
   first record number.
3. Each chunk is parsed independently. Only fragments of records that span chunks are shuffled for reassembly.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    last,
    lit,
    octet_length,
    regexp_replace,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipshelf.functions.urls import percent_decode
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import written
from clipshelf.sources import files
from clipshelf.sources.csv_chunks import Chunk
from clipshelf.sources.inputs import empty_table

_CHUNK_BYTES = 2 << 20
_MAX_RECORD_BYTES = 64 << 20

_CHUNK_KEY = ("file", "range_start", "part")
_CHUNK_METADATA_TYPE = pa.struct(
    {"ends_inside": pa.bool_()}
    | dict.fromkeys(["records_begun", "head_end", "tail_start"], pa.int64())
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "range_start": pa.int64(),
        "part": pa.int64(),
        "text": pa.binary(),
        "if_outside": _CHUNK_METADATA_TYPE,
        "if_inside": _CHUNK_METADATA_TYPE,
    }
)
_RECORD_SCHEMA = "file string, record_no bigint, fields array<string>, text string"


class CsvFiles(NamedTuple):
    """The matched ``files``, including empty ones, and all of their ``records``."""

    files: DataFrame
    records: DataFrame


def _iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ``((file, range_start), text)`` for each run of consecutive lines from the same byte range."""
    for batch in batches:
        ends = {
            end
            for name in ("file", "range_start")
            for end in pc.run_end_encode(batch[name]).run_ends.tolist()
        }
        for start, end in pairwise([0, *sorted(ends)]):
            text = pc.binary_join(
                pa.ListArray.from_arrays([start, end], batch["line"].cast(pa.binary())),
                b"\n",
            )
            yield (
                batch["file"][start].as_py(),
                batch["range_start"][start].as_py(),
            ), text[0].as_py() + b"\n"


def _pack_segments(segments: Iterator[bytes]) -> Iterator[bytes]:
    chunk = b""
    for segment in segments:
        chunk += segment.decode(errors="replace").encode()
        if len(chunk) >= _CHUNK_BYTES:
            yield chunk
            chunk = b""
    if chunk:
        yield chunk


def _get_chunk_metadata(chunk: Chunk) -> dict:
    return {field.name: getattr(chunk, field.name) for field in _CHUNK_METADATA_TYPE}


def _build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, range_start), segments in groupby(
        _iter_segments(batches), itemgetter(0)
    ):
        for part, text in enumerate(_pack_segments(map(itemgetter(1), segments))):
            chunk = {
                "file": file,
                "range_start": range_start,
                "part": part,
                "text": text,
            }
            metadata = {
                "if_outside": _get_chunk_metadata(Chunk(text, False)),
                "if_inside": _get_chunk_metadata(Chunk(text, True)),
            }
            yield pa.RecordBatch.from_pylist([chunk | metadata], _CHUNK_SCHEMA)


def _resolve_quote_states(chunks: DataFrame) -> DataFrame:
    """Return each chunk's start state (``begins_inside``), its metadata for that state, and ``records_before``.

    A chunk either preserves the quote state, toggles it, or resets it to a fixed value. Its start state is therefore
    the state after the last reset, inverted once for each toggle since.
    """
    preceding = (
        Window.partitionBy("file")
        .orderBy("range_start", "part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside = col("if_outside.ends_inside")
    from_inside = col("if_inside.ends_inside")
    last_reset = last(
        when(from_outside == from_inside, from_inside != col("is_flipped")),
        ignorenulls=True,
    )
    return (
        chunks.withColumn(
            "is_flipped", count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
        )
        .withColumn(
            "begins_inside",
            coalesce(last_reset.over(preceding), lit(False)) != col("is_flipped"),
        )
        .withColumn("note", expr("if(begins_inside, if_inside, if_outside)"))
        .withColumn(
            "records_before", zeroifnull(F.sum("note.records_begun").over(preceding))
        )
        .select(*_CHUNK_KEY, "begins_inside", "records_before", "note.*")
    )


def _parse_complete_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        chunk = Chunk(row["text"], row["begins_inside"])
        texts = chunk.texts()
        record_numbers = row["records_before"] + 1 + np.arange(len(texts))
        yield pa.record_batch(
            {
                "file": pa.repeat(row["file"], len(texts)),
                "record_no": record_numbers,
                "fields": chunk.fields(),
                "text": texts,
            }
        )


def _with_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse reassembled records into a ``fields`` column, which is null for a record with an unclosed quote."""
    for batch in batches:
        records = (
            Chunk(text.encode() + b"\n", False) for text in batch["text"].to_pylist()
        )
        fields = [
            None if record.ends_inside else record.fields()[0].as_py()
            for record in records
        ]
        yield batch.add_column(2, "fields", pa.array(fields, pa.list_(pa.string())))


def _reassemble_split_records(
    resolved_chunks: DataFrame, longest_record: int
) -> DataFrame:
    """Reassemble records from fragments. Oversized ones stay split, as a stray quote can span the rest of a file."""
    fragments_sql = """stack(2,
        records_before, string(substr(text, 1, head_end)),
        records_before + records_begun, string(substr(text, tail_start + 1))
    ) as (record_no, text)"""
    boundary_chunks = resolved_chunks.where("begins_inside or ends_inside")
    fragments = written(
        boundary_chunks.selectExpr(*_CHUNK_KEY, fragments_sql).where("text is not null")
    )
    if fragments.isEmpty():
        return empty_table(resolved_chunks.sparkSession, _RECORD_SCHEMA)
    record_key = ["file", "record_no"]
    size_checks = fragments.groupBy(*record_key).agg(
        (F.sum(octet_length("text")) <= longest_record).alias("fits")
    )
    fragments = lookup(fragments, size_checks, record_key)
    text = expr(
        "array_join(sort_array(collect_list(struct(range_start, part, text))).text, '') as text"
    )
    reassembled = (
        fragments.where("fits")
        .groupBy(*record_key)
        .agg(text)
        .mapInArrow(_with_fields, _RECORD_SCHEMA)
    )
    return written(
        reassembled.unionByName(
            fragments.where("not fits").select(*record_key, "text"),
            allowMissingColumns=True,
        )
    )


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize file URIs, which Spark percent-encodes and, when they have no host, formats in two ways."""
    return percent_decode(regexp_replace(uri_col, r"^(\w+):///", "$1:/")).alias("file")


def read_records(
    spark: SparkSession, pattern: str, longest_record: int = _MAX_RECORD_BYTES
) -> CsvFiles:
    """Return the UTF-8 files matching a glob, and each record's ``file``, ``record_no``, ``fields`` and ``text``.

    Records are numbered from 1 in each file, skipping blank lines, and the first record's fields are also the file's
    ``header``. Parsing matches Python's ``csv`` module, and quoted line breaks are preserved. ``fields`` is null for a
    record with an unclosed quote at end of file, and for one that spans chunks and exceeds ``longest_record`` bytes,
    whose text is returned across multiple rows. Byte ranges are sized by
    ``spark.sql.files.maxPartitionBytes`` and end at line feeds.
    """
    if next(files.glob_descending(spark, pattern), None) is None:
        return CsvFiles(
            empty_table(spark, "file string, header array<string>"),
            empty_table(spark, _RECORD_SCHEMA),
        )
    lines = spark.read.options(**files.NO_CHECKSUM_OPTIONS).text(pattern, lineSep="\n")
    input_files = spark.createDataFrame(
        pa.table({"file": pa.array(lines.inputFiles(), pa.string())})
    )
    lines = lines.selectExpr(
        "_metadata.file_path file",
        "_metadata.file_block_start range_start",
        "binary(value) line",
    )
    chunks = written(
        lines.mapInArrow(_build_chunks, from_arrow_schema(_CHUNK_SCHEMA)).withColumn(
            "file", _normalize_file_uri("file")
        )
    )
    resolved_chunks = lookup(
        chunks.select(*_CHUNK_KEY, "text"),
        written(_resolve_quote_states(chunks)),
        _CHUNK_KEY,
        "inner",
    )

    reassembled = _reassemble_split_records(resolved_chunks, longest_record)
    header_candidates = (
        resolved_chunks.where("records_before = 0")
        .mapInArrow(_parse_complete_records, _RECORD_SCHEMA)
        .union(reassembled)
    )
    headers = header_candidates.where(
        "record_no = 1 and fields is not null"
    ).selectExpr("file", "fields as header")
    records = resolved_chunks.mapInArrow(_parse_complete_records, _RECORD_SCHEMA).union(
        reassembled
    )
    return CsvFiles(
        input_files.select(_normalize_file_uri("file")).join(headers, "file", "left"),
        records,
    )

"""The parallel CSV reader against Python's own. The stray quotes and cut-off files here are made up for the tests."""

import csv
import io
import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clipshelf.sources import csv_records
from clipshelf.sources.csv_chunks import Chunk
from clipshelf.sources.csv_records import read_records
from tests.helpers import collect_tuples

CSV_FRAGMENTS = [*'aé😀 ,,""\n\n\r\x00', "\r\n", '""', ',"', '",', '"\n']


def reference_csv_records(text: str) -> list[list[str]]:
    return [fields for fields in csv.reader(io.StringIO(text, newline="")) if fields]


def ends_inside_quotes(text: str) -> bool:
    return reference_csv_records(text + "\nend")[-1] != ["end"]


@settings(max_examples=500)
@given(st.lists(st.sampled_from(CSV_FRAGMENTS)).map("".join))
def test_chunk_parsing_matches_python_csv_reader(text):
    chunk, continuation = (
        Chunk(f"{text}\n".encode(), starts_in_quotes)
        for starts_in_quotes in (False, True)
    )
    assert (chunk.ends_inside, continuation.ends_inside) == (
        ends_inside_quotes(text),
        ends_inside_quotes('"' + text),
    )
    assert (
        chunk.fields().to_pylist()
        == reference_csv_records(text)[: -1 if chunk.ends_inside else None]
    )
    assert chunk.fields().to_pylist() == reference_csv_records(
        "\n".join(chunk.texts().to_pylist())
    )
    assert (
        continuation.fields().to_pylist()
        == reference_csv_records('"' + text)[
            1 : -1 if continuation.ends_inside else None
        ]
    )
    assert continuation.records_begun == len(reference_csv_records('"' + text)) - 1


def test_arbitrary_input_splits_match_python_csv_records_in_file_order(
    spark, configure, tmp_path
):
    rng = random.Random(4)
    texts = {
        f"soup {number}%41.csv": "".join(rng.choices(CSV_FRAGMENTS, k=250))
        for number in range(3)
    }
    texts["one-long-field.csv"] = 'a,b\r\n1,"' + "x,y\r\n\r\n" * 60 + '"\r\n2,3'
    texts["only-quotes.csv"] = '"\n' * 200
    texts["cut-off.csv"] = 'a\nb\n"' + "never closed\n" * 20
    for name, text in (
        texts | {"empty.csv": "", "blank.csv": "\n\r\n", "marked.csv": "﻿a\n"}
    ).items():
        (tmp_path / name).write_bytes(text.encode())
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "61",
            "spark.sql.files.maxPartitionNum": "8",
        }
    )

    files_df, records_df = read_records(spark, f"{tmp_path}/*.csv")
    expected = [(f"file:{tmp_path}/marked.csv", 1, ["a"])]
    for name, text in texts.items():
        fields = (
            reference_csv_records(text)[:-1] + [None]
            if ends_inside_quotes(text)
            else reference_csv_records(text)
        )
        expected += [
            (f"file:{tmp_path}/{name}", record_no, record)
            for record_no, record in enumerate(fields, 1)
        ]
    assert collect_tuples(records_df, "file", "record_no", "fields") == sorted(expected)
    headers = {file: fields for file, record_no, fields in expected if record_no == 1}
    assert collect_tuples(files_df) == sorted(
        (f"file:{path}", headers.get(f"file:{path}")) for path in tmp_path.iterdir()
    )


def test_file_with_quoted_line_breaks_is_split_across_partitions(
    spark, configure, tmp_path
):
    rng = random.Random(1)
    rows = [
        [str(number), f'"{rng.getrandbits(200)}"\r\n,\n'] for number in range(20_000)
    ]
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file).writerows(rows)
    configure({"spark.sql.files.maxPartitionBytes": "256k"})

    records_df = read_records(spark, str(tmp_path / "large.csv")).records
    actual = collect_tuples(
        records_df.selectExpr("record_no", "fields", "spark_partition_id()")
    )
    assert [row[:2] for row in actual] == list(enumerate(rows, 1))
    partition_ids = [partition_id for *_, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 4


def test_unclosed_quote_does_not_load_rest_of_file_into_one_value(
    spark, configure, tmp_path
):
    unclosed_record = '"stray\n' + "one,more\n" * 100
    (tmp_path / "stray.csv").write_text("a,b\n" + unclosed_record)
    configure({"spark.sql.files.maxPartitionBytes": "200"})
    records_df = read_records(
        spark, str(tmp_path / "stray.csv"), longest_record=300
    ).records
    fragments = [
        text
        for (text,) in collect_tuples(
            records_df.filter("record_no = 2 and fields is null"), "text"
        )
    ]
    assert (
        sum(map(len, fragments)) == len(unclosed_record)
        and max(map(len, fragments)) < 300
    )


def test_large_input_split_produces_multiple_chunks(monkeypatch):
    monkeypatch.setattr(csv_records, "_CHUNK_BYTES", 6)
    lines = pa.table(
        {"file": [*"aaaaab"], "range_start": [0, 0, 0, 0, 9, 9], "line": [b"xy"] * 6}
    )
    chunks = pa.concat_batches(csv_records._build_chunks(iter(lines.to_batches(3))))
    assert [tuple(chunk.values())[:4] for chunk in chunks.to_pylist()] == [
        ("a", 0, 0, b"xy\n" * 3),
        ("a", 0, 1, b"xy\n"),
        ("a", 9, 0, b"xy\n"),
        ("b", 9, 0, b"xy\n"),
    ]

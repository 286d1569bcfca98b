"""Tests for exporting and re-importing per-account CSV files."""

import math
import random
import struct
from pathlib import Path

import pytest
from pyarrow import fs

from clipshelf import Workspace, jobs
from clipshelf.plans import reports
from clipshelf.sources import account_files
from tests.helpers import collect_tuples, write_inputs
from tests.rows import make_attempt, clip, product, make_video


def read_folder_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in folder.iterdir() if path.is_file()}


def test_import_preserves_literal_account_names_and_quoted_newlines(spark, tmp_path):
    Path(tmp_path, "videos_a%41.csv").write_bytes(
        b'video_url,search_phrase\r\nfirst,"a\r\nb"\r\n'
    )
    Path(tmp_path, "videos_aA.csv").write_bytes(b"video_url\nsecond\n")
    imported_rows = collect_tuples(
        jobs.adopt_account_files(spark, str(tmp_path)),
        "account",
        "video_url",
        "search_phrase",
    )
    assert imported_rows == [("a%41", "first", "a\r\nb"), ("aA", "second", None)]


def test_export_import_round_trip_is_byte_identical(spark, tmp_path, store):
    rng = random.Random(2)
    doubles = [
        2e23,
        1e16,
        1e-5,
        0.0001,
        -0.0,
        5e-324,
        -math.inf,
        *struct.unpack("200d", rng.randbytes(1600)),
    ]
    doubles = [value for value in doubles if not math.isnan(value)]
    products = [
        product(row, price=value, est_commission=math.nan)
        for row, value in enumerate(doubles)
    ]
    accounts = ["", "a/b", "..", "a:b", "a%41", "aA", "_x y", "語" * 100, "n\0l", "a~b"]
    videos = [make_video(row, account=account) for row, account in enumerate(accounts)]
    videos += [make_video(21, search_phrase=' a,"b"\r\n\\', link="", is_uploaded=None)]
    videos += [make_video(20, link="NA", is_uploaded=True)]
    videos += [
        make_video(row, account="large")
        for row in rng.sample(range(100, 2**62), 30_000)
    ]
    inputs = write_inputs(
        tmp_path / "in",
        products=products,
        videos=videos,
        publish_attempts=[make_attempt(1, clip(21))],
    )
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    first_dir.mkdir()
    (first_dir / "videos_ann.csv").write_text("older and longer\n" * 100)

    exported_df = jobs.export_account_files(spark, inputs, store, folder=str(first_dir))
    files = read_folder_files(first_dir)
    assert (
        len(files) == len(accounts) + 3
        and {"videos_a%41.csv", "videos__x y.csv"} <= files.keys()
    )
    assert files["videos_ann.csv"].decode() == (
        f'video_url,search_phrase,link,is_uploaded\n{clip(20)},,NA,True\n{clip(21)}," a,""b""\r\n\\",,\n'
    )
    assert [
        line.split(",")[7:9]
        for line in files["products_ann.csv"].decode().splitlines()[1:]
    ] == [["", repr(value)] for value in doubles]
    large_account_urls = [
        line.split(",")[0]
        for line in files["videos_large.csv"].decode().splitlines()[1:]
    ]
    assert large_account_urls == [
        clip(row) for row in sorted(row["video_row"] for row in videos[-30_000:])
    ]
    uploaded_df = exported_df.filter(
        f"account = 'ann' and startswith(record, '{clip(21)}')"
    )
    assert (
        collect_tuples(uploaded_df, "line_no")
        == collect_tuples(reports.uploaded_line_report(spark, inputs), "line_no")
        == [(3,)]
    )
    assert ("large", 30_000) in collect_tuples(
        Workspace(spark, inputs, store).read("exported_files"), "account", "records"
    )

    imported_df = jobs.adopt_account_files(
        spark, str(first_dir), str(tmp_path / "other")
    )
    assert {
        account
        for (account,) in collect_tuples(imported_df.select("account").distinct())
    } == {*accounts, "ann", "large"}
    jobs.export_account_files(
        spark, str(first_dir), str(tmp_path / "other"), folder=str(second_dir)
    )
    assert read_folder_files(second_dir) == files


def test_failed_concatenation_preserves_existing_file(tmp_path):
    target = tmp_path / "videos_ann.csv"
    filesystem = fs.LocalFileSystem()
    target.write_text("old\n")
    with pytest.raises(FileNotFoundError):
        account_files._concatenate_parts(
            b"new\n", filesystem, str(tmp_path / "lost parts"), filesystem, str(target)
        )
    assert target.read_text() == "old\n" and list(tmp_path.glob("[!.]*")) == [target]

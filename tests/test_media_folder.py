"""Tests for listing and auditing a media directory on disk."""

import os
from pathlib import Path

import pytest
from pyarrow import fs

from clipshelf import Workspace, jobs
from clipshelf.plans import reports
from clipshelf.sources import media_folder
from clipshelf.sources.media_folder import list_folder
from tests.helpers import timestamp_at, collect_tuples, write_inputs
from tests.rows import clip, make_offer, make_video


def make_files(root_dir: Path, sizes: dict[str, int]) -> None:
    for name, size in sizes.items():
        (root_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (root_dir / name).write_bytes(bytes(size))
        os.utime(root_dir / name, (0, timestamp_at().timestamp()))


def test_lists_nested_empty_hidden_and_unusually_named_files(spark, tmp_path):
    sizes = {
        ".hidden": 0,
        "_tmp/part": 3,
        "a/b/c/%41 *?:[é].mp4": 5,
        "x" * 255: 1,
        "line\nbreak": 2,
    }
    make_files(tmp_path, sizes | {os.fsdecode(b"bad\xff"): 7})
    (tmp_path / "vacant").mkdir()
    for name, target in {
        "a/loop": tmp_path,
        "broken": tmp_path / "gone",
        "alias": tmp_path / "_tmp/part",
    }.items():
        (tmp_path / name).symlink_to(target)

    expected = sorted(
        (f"in/{name}", size, timestamp_at())
        for name, size in (sizes | {"alias": 3, "bad�": 7}).items()
    )
    assert collect_tuples(list_folder(spark, f"file://{tmp_path}/", "in/")) == expected
    assert list_folder(spark, str(tmp_path / "nowhere")).isEmpty()


def test_large_directory_listing_is_distributed_across_partitions(spark, tmp_path):
    make_files(tmp_path, {f"{number}.mp4": 0 for number in range(400)})
    partition_ids = [
        partition_id
        for (partition_id,) in collect_tuples(
            list_folder(spark, str(tmp_path)).selectExpr("spark_partition_id()")
        )
    ]
    assert (
        len(partition_ids) == 400
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_remote_listing_includes_file_sizes(tmp_path):
    make_files(tmp_path, {"a/.b": 2, "a/c/d": 0})
    entries = sorted(
        media_folder._list_remote_entries(tmp_path.as_uri(), iter([b"/a", b"/gone"]))
    )
    assert [entry[:3] for entry in entries] == [
        (b"/a/.b", False, 2),
        (b"/a/c", True, None),
    ]


def test_get_file_sizes_queries_long_names_and_suppresses_only_invalid_name_errors():
    class FakeObjectStore:
        def get_file_info(self, paths: list[str]) -> list[fs.FileInfo]:
            if "private" in paths:
                raise PermissionError(13, "made up for the test")
            return [
                fs.FileInfo(path, fs.FileType.File, size=len(path)) for path in paths
            ]

    assert media_folder._get_file_sizes(FakeObjectStore(), ["x" * 300]) == [300]
    assert media_folder._get_file_sizes(
        fs.LocalFileSystem(), ["/" + "x" * 300, __file__]
    ) == [None, os.path.getsize(__file__)]
    with pytest.raises(PermissionError):
        media_folder._get_file_sizes(FakeObjectStore(), ["a", "private"])


def test_audit_classifies_files_and_reports_use_its_listing(spark, tmp_path, store):
    sizes = {
        "clips/1.mp4": 4,
        "clips/2.mp4": 0,
        "clips/9.mp4": 6,
        "1/1/2": 1,
        "shop/s.mp4": 2,
        ".hidden": 0,
    }
    make_files(tmp_path / "media", sizes)
    shop_video = [{"default_format": {"url": "https://cdn.example/s.mp4"}}]
    inputs = write_inputs(
        tmp_path / "inputs",
        videos=[
            make_video(1),
            make_video(2),
            make_video(3, account="bob", video_url=clip(1), is_uploaded=True),
        ],
        offers=[
            make_offer(offer_id, item_id, video_info_list=shop_video)
            for offer_id, item_id in enumerate([1, 1, 2])
        ],
        publish_attempts=[],
    )

    audit_df = jobs.media_folder_audit(
        spark, inputs, store, folder=str(tmp_path / "media"), prefix="data/videos/"
    )
    assert [
        (path.removeprefix("data/videos/"), *rest)
        for path, *rest in collect_tuples(audit_df)
    ] == [
        (".hidden", 0, False, "stray", 0),
        ("1/1/2", 1, True, "old", 1),
        ("clips/1.mp4", 4, True, "clip", 2),
        ("clips/2.mp4", 0, False, "clip", 1),
        ("clips/9.mp4", 6, True, "stray", 0),
        ("shop/s.mp4", 2, True, "shop", 2),
    ]
    totals_by_kind = collect_tuples(Workspace(spark, inputs, store).read("media_kinds"))
    assert totals_by_kind == [
        ("clip", 2, 4),
        ("old", 1, 1),
        ("shop", 1, 2),
        ("stray", 2, 6),
    ]
    assert collect_tuples(
        reports.media_cleanup_plan(spark, inputs, store=store), "reason"
    ) == [("empty",), ("unreferenced",)]
    assert collect_tuples(
        reports.legacy_media_lookup(spark, inputs, store=store), "video_row"
    ) == [(2,)]
    assert collect_tuples(
        reports.shop_video_plan(spark, inputs, store=store), "is_held"
    ) == [(True,), (True,)]
    assert reports.media_inventory(spark, inputs, store=store).count() == len(sizes)

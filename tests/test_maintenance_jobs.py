"""Tests for jobs that update or validate stored tables."""

from pathlib import Path

import pytest

from clipshelf import Workspace, jobs
from tests.helpers import (
    timestamp_at,
    make_df,
    stopped_at,
    collect_tuples,
    write_inputs,
)
from tests.rows import clip, product_url, make_offer, product, make_video


def test_reset_writes_only_target_account_and_skips_noop_writes(spark, tmp_path, store):
    unflagged_df = make_df(
        spark,
        "product_row bigint, account string",
        [(1, "ann"), (2, "bob"), (3, "cat")],
    )
    unflagged_df.write.parquet(str(tmp_path / "products.parquet"))
    inputs = str(tmp_path)

    assert (
        jobs.reset_uploaded(spark, inputs, store, account="nobody")
        .filter("changed")
        .isEmpty()
    )
    assert not Path(store).exists()
    for account in ("ann", "bob", "bob"):
        reset_df = jobs.reset_uploaded(spark, inputs, store, account=account)
    assert collect_tuples(reset_df, "account", "is_uploaded", "changed") == [
        ("ann", False, False),
        ("bob", False, False),
        ("cat", None, False),
    ]
    assert [
        partition_dir.name
        for partition_dir in sorted(Path(store).glob("products/*/*/folder=*"))
    ] == ["folder=ann", "folder=bob"]

    compacted_df = jobs.compact_table(spark, inputs, store, table="products")
    assert len(compacted_df.inputFiles()) == 3
    assert collect_tuples(compacted_df, "account", "is_uploaded") == collect_tuples(
        reset_df, "account", "is_uploaded"
    )


def test_reset_requires_explicit_account_when_writing(spark, tmp_path, store):
    with pytest.raises(ValueError, match="name the account"):
        jobs.reset_uploaded(spark, str(tmp_path), store)


def test_refresh_and_related_links_both_apply_and_preserve_other_columns(
    spark, tmp_path, store
):
    inputs = write_inputs(
        tmp_path,
        products=[product(1, is_uploaded=True), product(2)],
        offers=[
            make_offer(5, stock=3, name="renamed"),
            make_offer(6, stock=None, fetched_at=timestamp_at(days=1)),
        ],
        related_pages=[
            (1, 1, 1, timestamp_at(), {"items": [{"shopid": 4, "itemid": 5}]}),
            (2, 1, 9, timestamp_at(), None),
        ],
    )
    workspace = Workspace(spark, inputs, store)
    jobs.attach_related_links(spark, inputs, store)
    assert collect_tuples(workspace.read("failed_lookups"), "lookup_id", "reason") == [
        (2, "no_answer")
    ]

    with stopped_at("products"):
        jobs.catalog_refresh(spark, inputs, store)
    assert collect_tuples(workspace.read("products"), "stock") == [(5,), (5,)]
    for _ in range(2):
        jobs.catalog_refresh(spark, inputs, store)
        assert collect_tuples(
            workspace.read("products"),
            "title",
            "is_uploaded",
            "stock",
            "source_offer_id",
            "related",
        ) == [
            ("Acme mug 1", True, 3, 5, product_url(4, 5)),
            ("Acme mug 2", False, 5, None, None),
        ]


def test_validation_routes_each_product_to_exactly_one_table(spark, odd_inputs, store):
    violations_df = jobs.catalog_validation(spark, odd_inputs, store)
    products_df, valid_df, quarantined_df = Workspace(
        spark, odd_inputs, store
    ).read_all("products", "sound_products", "quarantined_products")
    assert collect_tuples(
        valid_df.union(quarantined_df.drop("problems")), "product_row"
    ) == collect_tuples(products_df, "product_row")
    assert collect_tuples(quarantined_df, "product_row") == collect_tuples(
        violations_df.select("product_row").distinct()
    )


def test_compact_video_list_is_idempotent(spark, tmp_path, store):
    videos = [
        make_video(1),
        make_video(2, video_url=clip(1) + "/?a=1", is_uploaded=True),
        make_video(3, video_url=""),
    ]
    inputs = write_inputs(tmp_path, videos=videos)
    workspace = Workspace(spark, inputs, store)
    for merged_rows in (2, 1):
        assert collect_tuples(
            jobs.compact_video_list(spark, inputs, store), "merged_rows"
        ) == [(merged_rows,)]
        assert collect_tuples(
            workspace.read("videos"), "video_row", "video_url", "is_uploaded"
        ) == [(1, clip(1), True)]
        assert collect_tuples(workspace.read("unidentified_videos"), "video_row") == [
            (3,)
        ]

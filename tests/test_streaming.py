"""Tests for streaming jobs: mid-batch failures, checkpoint recovery and late-arriving data."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clipshelf import Settings, StreamPace, Workspace, jobs, streaming
from clipshelf.schemas import INPUT_SCHEMAS
from tests.helpers import (
    assert_matches_sql,
    timestamp_at,
    append_log_file,
    stopped_at,
    collect_tuples,
    write_inputs,
)
from tests.odd_tables import generate_edge_case_rows
from tests.rows import (
    CAPTCHA_HTML,
    make_attempt,
    make_response_body,
    make_api_call,
    clip,
    make_offer,
    make_offer_page,
    product,
    make_results_html,
    make_search_page,
    make_video,
)

# Stream name -> (source logs, last table written in each micro-batch).
STREAMS = {
    "stream_collect_products": (["offers"], "products"),
    "stream_collect_videos": (["search_pages"], "videos"),
    "stream_latest_offers": (["offers"], "latest_offers"),
    "stream_daily_rejections": (["offers"], "daily_rejections"),
    "stream_page_acceptance": (["offer_pages"], "search_progress"),
    "stream_mark_uploaded": (["publish_attempts"], "videos"),
    "stream_attempt_favorites": (
        ["publish_attempts", "favorite_actions"],
        "attempt_favorites",
    ),
    "stream_publish_sessions": (["publish_attempts"], "publish_sessions"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_uncommitted_batch_is_replayed_without_data_loss_or_duplicates(
    spark, tmp_path, store, name
):
    logs, last_table = STREAMS[name]
    tables = generate_edge_case_rows(list(INPUT_SCHEMAS), seed=1)
    inputs = write_inputs(
        tmp_path, **{table: rows for table, rows in tables.items() if table not in logs}
    )
    stream = getattr(streaming, name)

    for log in logs:
        append_log_file(tmp_path, log, tables[log][::2])
    with stopped_at(last_table, after_writing=True):
        stream(spark, inputs, store)
    for log in logs:
        append_log_file(tmp_path, log, tables[log][1::2])
    assert_matches_sql(stream(spark, inputs, store), inputs, name)


def test_archive_is_processed_once_across_multiple_batches(spark, tmp_path, store):
    inputs = write_inputs(
        tmp_path, offers=[make_offer(offer_id) for offer_id in range(9)]
    )
    for _ in range(2):
        assert collect_tuples(
            streaming.stream_latest_offers(spark, inputs, store), "offer_id"
        ) == [(8,)]
        assert (
            len(list(tmp_path.glob("store/checkpoints/latest_offers/commits/[0-9]")))
            == 3
        )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path, store):
    append_log_file(tmp_path, "offers", [make_offer(1)])
    settings = Settings(streams=StreamPace(interval="200 milliseconds"))
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            streaming.stream_latest_offers,
            spark,
            str(tmp_path),
            store,
            settings=settings,
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            append_log_file(tmp_path, "offers", [make_offer(2)])
            time.sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_tuples(future.result(), "offer_id") == [(2,)]


def test_late_attempt_merges_adjacent_sessions(spark, tmp_path, store):
    def ingest_and_collect_sessions(*minutes: int) -> list[tuple]:
        attempts = [
            make_attempt(minute, clip(1), started_at=timestamp_at(minutes=minute))
            for minute in minutes
        ]
        append_log_file(tmp_path, "publish_attempts", attempts)
        sessions_df = streaming.stream_publish_sessions(spark, str(tmp_path), store)
        return collect_tuples(sessions_df, "session_start", "last_start", "attempts")

    assert ingest_and_collect_sessions(0, 60) == [
        (timestamp_at(), timestamp_at(), 1),
        (timestamp_at(hours=1), timestamp_at(hours=1), 1),
    ]
    assert ingest_and_collect_sessions(30, 60) == [
        (timestamp_at(), timestamp_at(hours=1), 3)
    ]
    assert ingest_and_collect_sessions(*range(120, 7201, 30)) == [
        (timestamp_at(), timestamp_at(hours=1), 3),
        (timestamp_at(hours=2), timestamp_at(days=5), 237),
    ]
    assert ingest_and_collect_sessions(-30, 90) == [
        (timestamp_at(minutes=-30), timestamp_at(days=5), 242)
    ]


def test_late_row_added_to_archive_between_runs_is_counted_once(spark, tmp_path, store):
    for days in ([400], [400, 1, 400], [400, 1, 400]):
        inputs = write_inputs(
            tmp_path,
            offers=[make_offer(day, fetched_at=timestamp_at(days=day)) for day in days],
        )
        counts_df = streaming.stream_daily_rejections(spark, inputs, store)
    assert collect_tuples(counts_df, "day", "offers") == [
        (timestamp_at(days=1).date(), 1),
        (timestamp_at(days=400).date(), 1),
    ]


def test_streams_do_not_modify_or_return_rows_written_by_batch_jobs(
    spark, tmp_path, store
):
    inputs = write_inputs(
        tmp_path, collect_runs=[], videos=[make_video(1), make_video(2)]
    )
    append_log_file(tmp_path, "offers", [make_offer(5, name="rebuilt")])
    append_log_file(tmp_path, "publish_attempts", [make_attempt(5, clip(1))])
    jobs.catalog_rebuild(spark, inputs, store)
    jobs.publish_settle(spark, inputs, store)

    append_log_file(
        tmp_path,
        "offers",
        [make_offer(1, name="late"), make_offer(6, 2, name="streamed")],
    )
    append_log_file(
        tmp_path,
        "publish_attempts",
        [make_attempt(1, clip(1)), make_attempt(6, clip(2))],
    )
    assert collect_tuples(
        streaming.stream_collect_products(spark, inputs, store), "title"
    ) == [("streamed",)]
    assert collect_tuples(
        Workspace(spark, inputs, store).read("products"), "title"
    ) == [("rebuilt",), ("streamed",)]
    assert collect_tuples(
        streaming.stream_mark_uploaded(spark, inputs, store), "video_row"
    ) == [(2,)]


@pytest.mark.parametrize(
    ("name", "journal"),
    [
        ("stream_page_acceptance", "seen_pages"),
        ("stream_attempt_favorites", "posting_events"),
        ("stream_publish_sessions", "seen_attempts"),
    ],
)
def test_incremental_run_does_not_read_or_rewrite_historical_partitions(
    spark, tmp_path, store, name, journal
):
    def ingest_and_count(days: range) -> int:
        append_log_file(
            tmp_path,
            "offer_pages",
            [
                make_offer_page(0, make_response_body(), run_id=10_000 * day)
                for day in days
            ],
        )
        append_log_file(
            tmp_path,
            "publish_attempts",
            [
                make_attempt(day, clip(1), started_at=timestamp_at(days=day + 0.5))
                for day in days
            ],
        )
        append_log_file(
            tmp_path,
            "favorite_actions",
            [
                make_api_call(day, clip(1), acted_at=timestamp_at(days=day + 0.5))
                for day in days
            ],
        )
        return getattr(streaming, name)(spark, str(tmp_path), store).count()

    assert ingest_and_count(range(20)) == 20
    history_files = list(Path(store, journal).glob("*/*.parquet"))
    assert len(history_files) == 20
    for file in history_files:
        file.write_text("damaged by the test, so that reading it would fail")
    assert ingest_and_count(range(20, 21)) == 21
    assert (
        pq.read_table(max(Path(store, STREAMS[name][1]).glob("*/change=*"))).num_rows
        == 1
    )


def test_late_search_updates_video_and_preserves_uploaded_flag(spark, tmp_path, store):
    inputs = write_inputs(
        tmp_path, products=[product(1), product(2)], videos=[make_video(1)]
    )
    workspace = Workspace(spark, inputs, store)
    results_html = make_results_html(clip(7))
    append_log_file(
        tmp_path,
        "search_pages",
        [
            make_search_page(20, "Acme mug 2", results_html),
            make_search_page(21, "x", CAPTCHA_HTML),
        ],
    )
    streaming.stream_collect_videos(spark, inputs, store)
    assert collect_tuples(workspace.read("videos"), "video_url", "is_uploaded") == [
        (clip(1), False),
        (clip(7), False),
    ]

    append_log_file(
        tmp_path,
        "publish_attempts",
        [make_attempt(1, clip(7)), make_attempt(2, clip(8))],
    )
    streaming.stream_mark_uploaded(spark, inputs, store)
    append_log_file(
        tmp_path, "search_pages", [make_search_page(10, "Acme mug 1", results_html)]
    )
    streaming.stream_collect_videos(spark, inputs, store)
    stored_videos = collect_tuples(
        workspace.read("videos"), "video_url", "search_phrase", "is_uploaded"
    )
    assert stored_videos == [(clip(1), None, False), (clip(7), "Acme mug 1", True)]
    assert collect_tuples(
        workspace.read("skipped_searches"), "request_id", "reason"
    ) == [(21, "captcha")]
    assert collect_tuples(workspace.read("unmatched_uploads"), "attempt_id") == [(2,)]


@pytest.mark.parametrize(
    "name, table",
    [("stream_collect_products", "products"), ("stream_mark_uploaded", "videos")],
)
def test_three_batches_write_one_file_per_account(spark, tmp_path, store, name, table):
    account_fields_by_id = {
        row_id: {"account": f"shop{row_id % 40}"} for row_id in range(120)
    }
    inputs = write_inputs(
        tmp_path / "inputs",
        collect_runs=[],
        offers=[
            make_offer(row_id, row_id) | account_fields
            for row_id, account_fields in account_fields_by_id.items()
        ],
        videos=[
            make_video(row_id, **account_fields)
            for row_id, account_fields in account_fields_by_id.items()
        ],
        publish_attempts=[
            make_attempt(row_id, clip(row_id), **account_fields)
            for row_id, account_fields in account_fields_by_id.items()
        ],
    )
    assert getattr(streaming, name)(spark, inputs, store).count() == 120
    paths = Path(store, table).glob("*/*/folder=*/*.parquet")
    assert [pq.ParquetFile(path).metadata.num_rows for path in paths] == [3] * 40

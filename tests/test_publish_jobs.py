"""Test publish job outputs, reruns and recovery from interruptions."""

from pathlib import Path

from clipshelf import Workspace, jobs
from tests.helpers import (
    timestamp_at,
    records,
    stopped_at,
    collect_tuples,
    write_inputs,
)
from tests.rows import (
    make_attempt,
    clip,
    product_url,
    make_media_file,
    product,
    make_publish_run,
    make_video,
)


def test_existing_plans_are_preserved_after_interruption_new_seed_and_new_runs(
    spark, tmp_path, store
):
    videos = [
        make_video(1),
        make_video(2, shop=9),
        make_video(3, video_url=None),
        make_video(4, link="x"),
        make_video(5, video_url=clip(1)),
    ]
    runs = [
        make_publish_run(1, 99),
        make_publish_run(2, 0),
        make_publish_run(3, 1, "nobody"),
    ]
    inputs = write_inputs(
        tmp_path, publish_runs=runs, videos=videos, products=[product(7)]
    )
    workspace = Workspace(spark, inputs, store)
    with stopped_at("dropped_draws"):
        jobs.publish_plan(spark, inputs, store, seed=1)
    first_plan = collect_tuples(workspace.read("publish_draws"))

    write_inputs(
        tmp_path, publish_runs=[*runs, make_publish_run(4, 99)], products=[product(8)]
    )
    jobs.publish_plan(spark, inputs, store, seed=2)
    assert (
        collect_tuples(workspace.read("publish_draws").filter("publish_id = 1"))
        == first_plan
    )
    assert collect_tuples(
        workspace.read("planned_posts"), "publish_id", "account", "video_url", "links"
    ) == [
        (1, "ann", clip(1), [product_url(1, 7)] * 6),
        (4, "ann", clip(1), [product_url(1, 8)] * 6),
    ]
    dropped_df = workspace.read("dropped_draws").filter("publish_id = 1")
    assert collect_tuples(dropped_df, "video_row", "reason") == [
        (2, "no_products"),
        (3, "no_url"),
        (4, "no_shop"),
    ]
    assert collect_tuples(workspace.read("plan_totals")) == [
        (1, "ann", 1, 1, 3),
        (2, "ann", 0, 0, 0),
        (3, "nobody", 0, 0, 0),
        (4, "ann", 1, 1, 3),
    ]


def test_publish_plan_is_empty_without_videos_or_products(spark, tmp_path, store):
    inputs = write_inputs(tmp_path, publish_runs=[make_publish_run(1, 3)])
    assert jobs.publish_plan(spark, inputs, store).isEmpty()
    assert collect_tuples(Workspace(spark, inputs, store).read("plan_totals")) == [
        (1, "ann", 0, 0, 0)
    ]


def test_favorite_call_plan_likes_then_unlikes_links_in_order_per_post(
    spark, tmp_path, store
):
    products = [
        product(row_id, est_commission=-float(row_id)) for row_id in range(1, 6)
    ]
    inputs = write_inputs(
        tmp_path,
        publish_runs=[make_publish_run(1, 99)],
        videos=[make_video(11), make_video(12, shop=2), make_video(13, shop=3)],
        products=[*products, product(8, shop=2, link=product_url(2, 8) + "/reviews")],
        manual_posts=[
            (7, "ann", timestamp_at(), clip(14), "/4/5", None),
            (8, "ann", timestamp_at(), clip(15), "typo", None),
        ],
    )
    calls_df = jobs.favorite_call_plan(spark, inputs, store)
    (post,) = records(
        Workspace(spark, inputs, store).read("publish_draws").filter("draw_no = 1")
    )
    items_by_commission_asc = sorted(set(post["bundle"]), reverse=True)
    assert 3 <= len(items_by_commission_asc) < len(post["bundle"])

    expected_calls = [
        (is_like, "11", "1", str(item))
        for is_like in (True, False)
        for item in items_by_commission_asc
    ]
    assert collect_tuples(
        calls_df,
        "post_id",
        "draw_no",
        "call_no",
        "is_like",
        "album",
        "shop_id",
        "item_id",
    ) == [
        *((None, 1, call_no, *call) for call_no, call in enumerate(expected_calls, 1)),
        (None, 2, 1, True, "12", None, None),
        (None, 2, 2, False, "12", None, None),
        (7, None, 1, True, "14", "4", "5"),
        (7, None, 2, False, "14", "4", "5"),
    ]


def test_publish_settle_flags_first_matching_rows_and_reports_unmatched_uploads(
    spark, tmp_path, store
):
    attempts = [
        make_attempt(1, clip(1)),
        make_attempt(2, clip(9)),
        make_attempt(3, clip(3), "cancelled"),
        make_attempt(4, clip(1), None),
    ]
    videos = [
        make_video(1, search_phrase="mug"),
        make_video(2, video_url=clip(1)),
        make_video(3, is_uploaded=None),
    ]
    inputs = write_inputs(tmp_path, publish_attempts=attempts * 2, videos=videos)
    workspace = Workspace(spark, inputs, store)
    with stopped_at("videos"):
        jobs.publish_settle(spark, inputs, store)
    assert collect_tuples(workspace.read("videos"), "video_row", "is_uploaded") == [
        (1, False),
        (2, False),
        (3, None),
    ]

    for expected_changes in ([(1,)], []):
        assert (
            collect_tuples(
                jobs.publish_settle(spark, inputs, store).filter("changed"), "video_row"
            )
            == expected_changes
        )
        stored_rows = collect_tuples(
            workspace.read("videos"), "video_row", "search_phrase", "is_uploaded"
        )
        assert stored_rows == [(1, "mug", True), (2, None, False), (3, None, None)]
    assert collect_tuples(workspace.read("unmatched_uploads")) == [(2, "ann", clip(9))]
    assert collect_tuples(workspace.read("publish_totals")) == [(1, "ann", 3, 2, 1)]
    assert collect_tuples(workspace.read("spent_files")) == [
        ("data/videos/clips/1.mp4",),
        ("data/videos/clips/9.mp4",),
    ]


def test_manual_posts_become_work_orders_or_are_quarantined(spark, tmp_path, store):
    submissions = [
        (clip(1), product_url(1, 2)),
        (clip(2), product_url(1, 2)),
        (clip(1), product_url(1, 2) + ","),
        ("", product_url(1, 2)),
    ]
    posts = [
        (post_id, "ann", timestamp_at(), url, links, None)
        for post_id, (url, links) in enumerate(submissions)
    ]
    inputs = write_inputs(
        tmp_path, manual_posts=posts, media_files=[make_media_file("clips/1.mp4", 5)]
    )
    jobs.manual_publish_plan(spark, inputs, store)
    workspace = Workspace(spark, inputs, store)
    assert collect_tuples(workspace.read("work_orders"), "post_id", "state") == [
        (0, "ready"),
        (1, "download"),
    ]
    assert collect_tuples(workspace.read("quarantined_posts"), "post_id", "state") == [
        (2, "bad_links"),
        (3, "no_video"),
    ]
    assert {path.name for path in Path(store).iterdir()} == {
        "work_orders",
        "quarantined_posts",
    }


def test_media_fetch_plan_detects_downloaded_empty_and_missing_files_on_disk(
    spark, tmp_path, store
):
    media_dir = tmp_path / "my media%20"
    (media_dir / "clips").mkdir(parents=True)
    (media_dir / "clips" / "a b+c.mp4").write_bytes(b"x" * 600_000)
    (media_dir / "clips" / "2.mp4").touch()
    (media_dir / "clips" / "_a.mp4").write_bytes(b"x")
    names = ["a%20b+c", "2", "3", "_a", "n%00l", "x" * 300]
    videos = [
        make_video(row_id, video_url=f"https://clips.example/{name}")
        for row_id, name in enumerate(names)
    ]
    inputs = write_inputs(tmp_path, videos=videos)

    plan_df = jobs.media_fetch_plan(spark, inputs, store, media_folder=str(media_dir))
    expected_states = [
        ("2", "empty", None),
        ("3", "missing", None),
        ("_a", "held", 0),
        ("a b+c", "held", 1),
    ]
    expected_states += [("n\0l", "missing", None), ("x" * 300, "missing", None)]
    assert collect_tuples(plan_df, "media_id", "state", "size_mb") == expected_states
    downloads = collect_tuples(
        Workspace(spark, inputs, store).read("downloads"), "media_id"
    )
    assert downloads == [
        (name,) for name, state, _ in expected_states if state != "held"
    ]
    assert (
        jobs.media_fetch_plan(spark, inputs, media_folder=str(tmp_path / "nowhere"))
        .filter("is_held")
        .isEmpty()
    )

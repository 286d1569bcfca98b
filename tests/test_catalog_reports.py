"""Test catalog, video, media and post reports against hand-computed expected rows."""

from clipshelf import jobs, streaming
from clipshelf.plans import reports
from tests.helpers import timestamp_at
from tests.rows import (
    make_attempt,
    make_api_call,
    clip,
    make_collect_run,
    product_url,
    make_media_file,
    product,
    make_video,
)

NAN = float("nan")


def test_shared_phrases(report):
    product_specs = [
        (1, "mug", 1.0),
        (2, "mug", 2.0),
        (3, "mug", NAN),
        (4, "Mug", 9.0),
        (5, None, 1.0),
        (6, None, 2.0),
    ]
    products = [
        product(row, search_phrase=phrase, est_commission=commission)
        for row, phrase, commission in product_specs
    ]
    assert report(
        reports.shared_phrases,
        products=[*products, product(7, search_phrase="mug", link=product_url(1, 1))],
    ) == [
        (2, "ann", "mug", product_url(1, 2), 1, product_url(1, 1), True),
        (3, "ann", "mug", product_url(1, 3), 1, product_url(1, 1), False),
    ]


def test_orphan_videos(report):
    videos = [
        make_video(1),
        make_video(2, link=None),
        make_video(3, link="/product/1x/2"),
        make_video(4, shop=2, is_uploaded=True),
    ]
    tables = {
        "videos": videos,
        "products": [product(1), product(2, shop=2, account="bob")],
    }
    assert report(reports.orphan_videos, "video_row shop_id reason", **tables) == [
        (2, None, "no_link"),
        (3, None, "bad_link"),
        (4, 2, "no_products"),
    ]


def test_legacy_media_lookup(report):
    videos = [
        make_video(1, is_uploaded=True),
        make_video(2, video_url=clip(2) + "/?x"),
        make_video(3),
        make_video(4, link="/1"),
    ]
    files = [
        make_media_file("1/1/1", 3 * 2**19),
        make_media_file("1/1/2", 0),
        make_media_file("1/1/3.mp4", 9),
        make_media_file("1/4", 9),
    ]
    assert report(reports.legacy_media_lookup, videos=videos, media_files=files) == [
        (1, "ann", "data/videos/1/1/1", 2),
        (2, "ann", "data/videos/1/1/2", 0),
    ]


def test_media_cleanup_plan(report):
    videos = [
        make_video(1),
        make_video(3, is_uploaded=True),
        make_video(4),
        make_video(5, video_url=clip(3), account="bob"),
    ]
    videos += [make_video(6, video_url=clip(4), account="bob")]
    files = [
        make_media_file(f"clips/{number}.mp4", number - 1) for number in range(1, 5)
    ] + [make_media_file("shop/x", 0)]
    attempts = [make_attempt(1, clip(3), account="bob"), make_attempt(2, clip(4))] * 2
    assert report(
        reports.media_cleanup_plan,
        videos=videos,
        media_files=files,
        publish_attempts=attempts,
    ) == [
        ("data/videos/clips/1.mp4", "empty", 0, 1),
        ("data/videos/clips/2.mp4", "unreferenced", 1, 0),
        ("data/videos/clips/3.mp4", "uploaded", 2, 2),
    ]


def test_creator_ranking(report):
    urls = [
        clip(1, "zoe"),
        clip(1, "zoe") + "?x",
        clip(2, "zoe"),
        clip(3, "al"),
        clip(4, "Bo"),
        "https://c/@zoe",
        None,
    ]
    videos = [
        make_video(row, video_url=url, is_uploaded=row == 1 or None)
        for row, url in enumerate(urls)
    ]
    assert report(reports.creator_ranking, videos=videos) == [
        ("ann", 1, "zoe", 2, 1),
        ("ann", 2, "Bo", 1, 0),
        ("ann", 3, "al", 1, 0),
    ]


def test_creator_ranking_supports_large_limits(report):
    def rank_with_large_limit(spark, inputs):
        return reports.creator_ranking(spark, inputs, count=1001)

    videos = [
        make_video(row, video_url=clip(row, f"c{row:04}")) for row in range(1, 1100)
    ]
    ranking = report(rank_with_large_limit, "creator_rank creator", videos=videos)
    assert ranking == [(row, f"c{row:04}") for row in range(1, 1002)]


def test_video_top_products(report):
    commissions = [1.0, NAN, 5.0, None, 5.0, 0.5, 2.0]
    products = [
        product(row, est_commission=value, stock=0)
        for row, value in enumerate(commissions)
    ]
    products += [product(8, shop=2), product(9, est_commission=99.0, account="bob")]
    videos = [
        make_video(1),
        make_video(2, shop=2),
        make_video(3, shop=3),
        make_video(4, is_uploaded=None),
        make_video(5, video_url=None),
    ]
    ranked = report(
        reports.video_top_products,
        "video_row product_rank product_row",
        products=products,
        videos=videos,
    )
    assert ranked == [
        (1, 1, 1),
        (1, 2, 3),
        (1, 3, 2),
        (1, 4, 4),
        (1, 5, 6),
        (1, 6, 0),
        (2, 1, 8),
    ]


def test_caption_overflow(report):
    tags = "😀" * 83
    product_specs = [
        (None, None),
        ("", "t" * 81),
        ("", "t" * 82),
        (tags, "t" * 5),
        (tags, "t"),
    ]
    products = [
        product(row, hashtags=hashtags, title=title)
        for row, (hashtags, title) in enumerate(product_specs)
    ]
    overflow = report(reports.caption_overflow, products=products)
    assert overflow == [("ann", "", 81, 3, 1, 0, 150), ("ann", tags, -2, 2, 2, 2, 155)]


def test_shop_scorecard(report):
    products = [
        product(1, shop_name=None, stock=1, est_commission=1.0),
        product(2, est_commission=3.0),
    ]
    products += [
        product(3, est_commission=NAN),
        product(4, shop=2, est_commission=None),
        product(5, shop_id=None),
    ]
    videos = [
        make_video(1),
        make_video(2, is_uploaded=None),
        make_video(3, shop=2, account="bob"),
    ]
    assert report(reports.shop_scorecard, products=products, videos=videos) == [
        ("ann", 1, None, 3, 2, 2.0, 3.0, 2, 1),
        ("ann", 2, "Acme Store", 1, 1, None, None, 0, 0),
    ]


def test_account_backlog(report):
    videos = [
        make_video(1),
        make_video(2),
        make_video(3, shop=2),
        make_video(4),
        make_video(5, video_url=None),
        make_video(6, is_uploaded=None),
    ]
    assert report(
        reports.account_backlog,
        videos=videos,
        products=[product(1), product(2, shop=2, account="bob")],
        collect_runs=[make_collect_run(account="cat")],
        publish_attempts=[
            make_attempt(1, clip(4)),
            make_attempt(2, clip(1), account="bob"),
            make_attempt(3, clip(2), None),
        ]
        * 2,
        media_files=[
            make_media_file("clips/1.mp4", 1),
            make_media_file("clips/2.mp4", 0),
            make_media_file("clips/3.mp4", 1),
        ],
    ) == [("ann", 6, 3, 2, 1), ("bob", 0, 0, 0, 0), ("cat", 0, 0, 0, 0)]


def test_better_paying_twins(report):
    product_specs = [
        (1, "Tea mug", 1.0),
        (1, "tea mug", 9.0),
        (2, " TEA  MUG", 3.0),
        (3, "tea mug", 3.0),
    ]
    product_specs += [
        (4, "mug tea", 20.0),
        (5, "tea mug", NAN),
        (None, "tea mug", 50.0),
        (1, " ", 1.0),
        (2, " ", 2.0),
    ]
    products = [
        product(row, shop_id=shop, title=title, est_commission=commission)
        for row, (shop, title, commission) in enumerate(product_specs)
    ]
    matches = report(
        reports.better_paying_twins,
        "product_row twin_row twin_commission",
        products=products,
    )
    assert matches == [(0, 2, 3.0), (2, 1, 9.0), (3, 1, 9.0)]


def test_favorite_success(report):
    call_specs = [
        (4, "b", 0),
        (1, "b", 0),
        (2, "a", 0),
        (3, None, 0),
        (5, "c", None),
        (6, "d", 7),
    ]
    calls = [
        make_api_call(call_id, None, attempt_id=1, link=link, error=error)
        for call_id, link, error in call_specs
    ]
    calls += [
        make_api_call(7, None, attempt_id=2, is_like=False, error=1),
        make_api_call(8, clip(2), error=1),
    ]
    attempts = [make_attempt(1, clip(1)), make_attempt(2, clip(2))]
    assert report(
        reports.favorite_success,
        publish_attempts=attempts * 2,
        favorite_actions=calls * 2,
    ) == [
        (1, clip(1), 6, False, 5, "b,a,b"),
        (2, clip(2), 0, True, None, ""),
    ]


def test_uploaded_line_report(report):
    videos = [
        make_video(5, account="bob"),
        make_video(10, video_url=None),
        make_video(70, is_uploaded=None),
    ]
    videos += [make_video(90, video_url=clip(70))]
    attempts = [
        make_attempt(1, clip(70)),
        make_attempt(2, None),
        make_attempt(3, clip(5)),
        make_attempt(4, clip(5), account="bob"),
    ]
    attempts += [make_attempt(5, clip(70), "Uploaded")]
    assert report(
        reports.uploaded_line_report, videos=videos, publish_attempts=attempts * 2
    ) == [
        (1, "ann", clip(70), 70, 3, None),
        (2, "ann", None, None, None, None),
        (3, "ann", clip(5), None, None, None),
        (4, "bob", clip(5), 5, 2, False),
    ]


def test_stuck_favorites(report):
    call_specs = [
        ("a", False, 1),
        ("a", True, 0),
        ("a", False, None),
        ("a", True, 1),
        ("b", True, 0),
        ("b", False, 0),
    ]
    call_specs += [("c", True, None), (None, True, 0)]
    calls = [
        make_api_call(call_id, None, link=link, is_like=is_like, error=error)
        for call_id, (link, is_like, error) in enumerate(call_specs)
    ]
    calls += [
        make_api_call(
            20, None, link="d", acted_at=timestamp_at(seconds=1), attempt_id=3
        ),
        make_api_call(21, None, link="d", is_like=False),
    ]
    assert report(reports.stuck_favorites, favorite_actions=calls[::-1] * 2) == [
        ("ann", "a", 1, None, timestamp_at(), 1),
        ("ann", "d", 20, 3, timestamp_at(seconds=1), 0),
    ]


def test_failing_videos(report):
    attempt_specs = [(1, "cancelled"), (1, "uploaded"), (1, "no_media"), (1, None)]
    attempt_specs += [(2, "cancelled"), (3, None), (3, None), (3, "uploaded")]
    attempts = [
        make_attempt(
            9 - hour, clip(clip_id), status, started_at=timestamp_at(hours=hour)
        )
        for hour, (clip_id, status) in enumerate(attempt_specs)
    ]
    attempts += [make_attempt(20, None, None), make_attempt(21, None, None)]
    assert report(reports.failing_videos, publish_attempts=attempts * 2) == [
        ("ann", clip(1), 2, 1, timestamp_at(hours=2), None)
    ]


def test_repeated_posts(report):
    attempts = [make_attempt(3, clip(1)), make_attempt(2, clip(1), account="bob")]
    attempts += [make_attempt(1, clip(1) + "/?x", started_at=timestamp_at(days=1))]
    attempts += [
        make_attempt(4, clip(2)),
        make_attempt(5, clip(2), "cancelled"),
        make_attempt(6, ""),
        make_attempt(7, ""),
    ]
    assert report(reports.repeated_posts, publish_attempts=attempts * 2) == [
        ("1", 3, 2, 2, "bob", timestamp_at(), timestamp_at(days=1))
    ]


def test_stream_attempt_favorites(report):
    before_midnight = {"hours": 23, "minutes": 45}
    attempts = [
        make_attempt(1, clip(1), started_at=timestamp_at(**before_midnight)),
        make_attempt(2, clip(1), started_at=timestamp_at(days=1)),
    ]
    attempts += [make_attempt(3, None)]
    call_specs = [
        (-1, True, 0),
        (0, True, 0),
        (900, False, 0),
        (1800, True, None),
        (1801, False, 5),
    ]
    calls = [
        make_api_call(
            offset,
            clip(1),
            acted_at=timestamp_at(**before_midnight, seconds=offset),
            is_like=is_like,
            error=error,
        )
        for offset, is_like, error in call_specs
    ]
    calls += [
        make_api_call(7, None),
        make_api_call(8, clip(1), account="bob", acted_at=timestamp_at(days=1)),
    ]
    assert report(
        streaming.stream_attempt_favorites,
        publish_attempts=attempts * 2,
        favorite_actions=calls * 2,
    ) == [
        (1, "ann", 1, 1, 1),
        (2, "ann", 0, 1, 2),
        (3, "ann", 0, 0, 0),
    ]


def test_product_promotion(report):
    products = [
        product(1),
        product(2),
        product(3, shop=2),
        product(4, link=product_url(1, 1)),
        product(5, link=None),
    ]
    videos = [
        make_video(1),
        make_video(2),
        make_video(3, shop=2, is_uploaded=None),
        make_video(4, shop=2, video_url=None),
    ]
    attempts = [
        make_attempt(1, clip(1)),
        make_attempt(2, None, started_at=timestamp_at(days=1)),
        make_attempt(3, clip(2), "cancelled"),
    ]
    calls = [
        make_api_call(call_id, None, attempt_id=attempt_id)
        for call_id, attempt_id in enumerate([1, 1, 2, 3, None])
    ]
    calls += [make_api_call(8, None, attempt_id=1, link=product_url(1, 2), error=1)]
    calls += [
        make_api_call(9, None, attempt_id=1, link=product_url(2, 3), is_like=False)
    ]
    tables = {
        "products": products,
        "videos": videos,
        "publish_attempts": attempts * 2,
        "favorite_actions": calls * 2,
    }
    assert report(
        reports.product_promotion,
        "product_row posts last_posted waiting_videos state",
        **tables,
    ) == [
        (1, 2, timestamp_at(days=1), 1, "posted"),
        (2, 0, None, 1, "waiting"),
        (3, 0, None, 0, "no_video"),
    ]


def test_manual_favorite_calls(report):
    raw_links = ["/p/2/9", " /p/01/%37?x", "/p/2/9"]
    post_specs = [
        (clip(1), ",".join(raw_links)),
        (clip(1), "/p/2/9,"),
        (clip(1), None),
        ("https://clips.example", "/p/2/9"),
    ]
    posts = [
        (post_id, "ann", timestamp_at(), url, links, None)
        for post_id, (url, links) in enumerate(post_specs)
    ]
    assert report(jobs.manual_favorite_calls, manual_posts=posts) == [
        (0, 1, "ann", True, raw_links[0], "2", "9"),
        (0, 2, "ann", True, raw_links[1], "01", "7"),
        (0, 3, "ann", True, raw_links[2], "2", "9"),
        (0, 4, "ann", False, raw_links[0], "2", "9"),
        (0, 5, "ann", False, raw_links[1], "01", "7"),
        (0, 6, "ann", False, raw_links[2], "2", "9"),
    ]


def test_selected_products_by_keyword_and_by_shop(report):
    products = [
        product(row, shop=row % 2, keyword=keyword)
        for row, keyword in enumerate(["b"] * 3 + [""] * 4 + ["c"] * 2)
    ]
    products += [
        product(10, keyword="c", stock=1),
        product(11, keyword="c", is_uploaded=None),
    ]
    by_keyword = report(
        reports.selected_keyword_products,
        "product_row pick_no group_size",
        products=products,
    )
    assert by_keyword == [(row, 2, 3) for row in range(3)] + [
        (row, 1, 4) for row in range(3, 7)
    ]
    by_shop = report(
        reports.selected_products, "product_row pick_no group_size", products=products
    )
    assert by_shop in (
        [(row, 1, 5) for row in range(0, 9, 2)],
        [(row, 1, 4) for row in range(1, 9, 2)],
    )

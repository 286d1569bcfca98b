"""Tests for random sampling: invariants checked by brute force, uniformity and seed reproducibility."""

import math
import re
from collections import Counter, defaultdict
from itertools import permutations
from urllib.parse import unquote, urlsplit

import pytest

from clipshelf import PostFormat, Settings, Workspace, jobs
from clipshelf.plans import bundles, groups, reports
from tests.helpers import make_df, records, collect_tuples
from tests.rows import product, make_publish_run, make_video

TAG_ORDERS = {" ".join(order) for order in permutations(PostFormat().campaign_tags)}


def read(spark, inputs: str, table_name: str) -> list[dict]:
    """Return a table's rows sorted by its first column."""
    return sorted(
        records(Workspace(spark, inputs).read(table_name)),
        key=lambda row: next(iter(row.values())),
    )


def group_rows(rows: list[dict], *columns: str) -> dict[tuple, list[dict]]:
    result = defaultdict(list)
    for row in rows:
        result[tuple(row[column] for column in columns)].append(row)
    return result


def get_product_pools_by_video(spark, inputs: str) -> dict[int, list[dict]]:
    """Map each video to its candidate products, skipping videos with no URL or no candidates."""
    products_by_shop = group_rows(read(spark, inputs, "products"), "account", "shop_id")
    pools = {}
    for row in read(spark, inputs, "videos"):
        shop_match = re.fullmatch(
            r"[^/]*/[^/]*/([0-9]+)(/.*)?", urlsplit(row["link"] or "").path
        )
        if (
            shop_match
            and row["video_url"] is not None
            and products_by_shop[row["account"], int(shop_match[1])]
        ):
            pools[row["video_row"]] = products_by_shop[
                row["account"], int(shop_match[1])
            ]
    return pools


def merit(row: dict) -> tuple:
    is_missing = row["est_commission"] is None or math.isnan(row["est_commission"])
    return is_missing, 0 if is_missing else row["est_commission"], -row["product_row"]


def expected_captions(top_product: dict) -> set[str]:
    tags = [f"{order} {top_product['hashtags'] or ''}" for order in TAG_ORDERS]
    return {
        f"{(top_product['title'] or '')[: 149 - len(text)]} {text}" for text in tags
    }


def assert_uniform(counts: Counter, num_outcomes: int) -> None:
    """Assert that the chi-squared statistic is within five standard deviations of that of a uniform sample."""
    expected = counts.total() / num_outcomes
    statistic = sum((count - expected) ** 2 / expected for count in counts.values())
    assert len(counts) == num_outcomes
    assert statistic < num_outcomes + 5 * math.sqrt(2 * num_outcomes)


def test_runs_sample_requested_count_or_fall_back_to_all_videos(spark, inputs):
    videos_by_account = group_rows(read(spark, inputs, "videos"), "account")
    samples_by_run = group_rows(
        records(reports.video_draws(spark, inputs).orderBy("draw_no")), "publish_id"
    )
    for run in read(spark, inputs, "publish_runs"):
        count = 1 if run["video_count"] is None else run["video_count"]
        account_videos, run_samples = videos_by_account[
            run["account"],
        ], samples_by_run.pop((run["publish_id"],), [])
        pending = {
            (row["video_row"], row["video_url"])
            for row in account_videos
            if row["is_uploaded"] is False
        }
        sampled = [(sample["video_row"], sample["video_url"]) for sample in run_samples]
        assert [sample["draw_no"] for sample in run_samples] == list(
            range(1, len(run_samples) + 1)
        )
        assert all(
            sample["whole_list"] == (count > len(pending)) for sample in run_samples
        )
        if count > len(pending):
            assert sampled == [
                (row["video_row"], row["video_url"]) for row in account_videos
            ]
        else:
            assert len(sampled) == max(count, 0) and set(sampled) <= pending
    assert not samples_by_run


def test_samples_six_products_from_shop_of_each_pending_video(spark, inputs):
    pools = get_product_pools_by_video(spark, inputs)
    pending = {
        row["video_row"]
        for row in read(spark, inputs, "videos")
        if row["is_uploaded"] is False
    }
    samples_by_video = group_rows(
        records(reports.bundle_draws(spark, inputs)), "video_row"
    )
    assert {row for (row,) in samples_by_video} == pending & pools.keys()
    for (row,), samples in samples_by_video.items():
        allowed = {
            (candidate["product_row"], candidate["link"], len(pools[row]))
            for candidate in pools[row]
        }
        assert sorted(sample["draw_no"] for sample in samples) == [1, 2, 3, 4, 5, 6]
        assert {
            (sample["product_row"], sample["link"], sample["pool_size"])
            for sample in samples
        } <= allowed


def test_captions_use_top_ranked_product_in_shop(spark, inputs):
    pools = get_product_pools_by_video(spark, inputs)
    pending = {
        row["video_row"]
        for row in read(spark, inputs, "videos")
        if row["is_uploaded"] is False
    }
    captions = records(reports.video_captions(spark, inputs))
    assert sorted(row["video_row"] for row in captions) == sorted(
        pending & pools.keys()
    )
    for row in captions:
        top_product = max(pools[row["video_row"]], key=merit)
        assert (row["product_row"], row["caption_length"]) == (
            top_product["product_row"],
            len(row["caption"]),
        )
        assert row["caption"] in expected_captions(top_product) and row[
            "caption"
        ].startswith(f"{row['title_part']} #")


def test_publish_plan_assigns_state_bundle_caption_and_file_to_each_sample(
    spark, inputs
):
    pools = get_product_pools_by_video(spark, inputs)
    nonempty_files = {
        row["path"] for row in read(spark, inputs, "media_files") if row["length"] > 0
    }
    plan_df = jobs.publish_plan(spark, inputs, seed=3)
    key_columns = ("publish_id", "draw_no", "account", "video_row", "video_url")
    assert collect_tuples(plan_df, *key_columns) == collect_tuples(
        reports.video_draws(spark, inputs, seed=3), *key_columns
    )

    for (_, url), samples in group_rows(
        records(plan_df.orderBy("draw_no")), "publish_id", "video_url"
    ).items():
        post, *duplicates = [
            sample for sample in samples if sample["video_row"] in pools
        ] or [None]
        for sample in samples:
            if sample is not post:
                assert sample["state"] == (
                    "repeat" if sample in duplicates else "dropped"
                )
                assert [
                    sample[column]
                    for column in ("bundle", "caption", "file", "is_held")
                ] == [None] * 4
        if post:
            candidates = {
                row["product_row"]: row
                for sample in (post, *duplicates)
                for row in pools[sample["video_row"]]
            }
            bundle = [candidates[row] for row in post["bundle"]]
            segments = [
                segment
                for segment in unquote(urlsplit(url).path).split("/")
                if segment not in ("", ".")
            ]
            file = f"data/videos/clips/{segments[-1]}.mp4" if segments else None
            assert (post["state"], len(bundle), post["file"], post["is_held"]) == (
                "planned",
                6,
                file,
                file in nonempty_files,
            )
            assert [merit(row) for row in bundle] == sorted(
                merit(row) for row in bundle
            )
            assert post["caption"] in expected_captions(bundle[-1])


@pytest.mark.parametrize(
    ("distinct", "bundle"), [(False, [8] * 6), (True, [3, 4, 5, 6, 7, 8])]
)
def test_repeatedly_sampled_video_gets_top_products_across_samples(
    spark, distinct, bundle
):
    videos_df = make_df(
        spark,
        "videos",
        [make_video(row, video_url="https://clips.example/@a") for row in range(60)],
    )
    products_df = make_df(
        spark, "products", [product(row, est_commission=row) for row in range(1, 9)]
    )
    samples_df = bundles.sample_videos(
        make_df(spark, "publish_runs", [make_publish_run(1, 60)]), videos_df
    )
    settings = Settings(posts=PostFormat(distinct_products=distinct))
    plan_df = bundles.plan_posts(
        samples_df, products_df, make_df(spark, "media_files", []), settings=settings
    )
    assert collect_tuples(plan_df.filter("state != 'repeat'"), "draw_no", "bundle") == [
        (1, bundle)
    ]


def test_falls_back_to_pending_videos_when_reposting_is_disabled(spark):
    videos_df = make_df(
        spark,
        "videos",
        [
            make_video(1, is_uploaded=True),
            make_video(2),
            make_video(3, is_uploaded=None),
            make_video(4),
        ],
    )
    runs_df = make_df(spark, "publish_runs", [make_publish_run(1, 3)])
    samples_df = bundles.sample_videos(
        runs_df, videos_df, posts=PostFormat(repost_when_short=False)
    )
    assert collect_tuples(samples_df, "draw_no", "video_row") == [(1, 2), (2, 4)]


def test_video_sampling_is_uniform_independent_and_reproducible(spark):
    videos = [make_video(row * 50_000, is_uploaded=row > 5) for row in range(1, 9)]
    runs_df = make_df(
        spark,
        "publish_runs",
        [make_publish_run(publish_id, 2) for publish_id in range(2000)],
    )

    def sample_video_rows(input_videos: list[dict], seed: int) -> list[int]:
        samples_df = bundles.sample_videos(
            runs_df, make_df(spark, "videos", input_videos), seed
        )
        return [
            row
            for _, _, row in collect_tuples(
                samples_df, "publish_id", "draw_no", "video_row"
            )
        ]

    sampled = sample_video_rows(videos, 1)
    assert_uniform(Counter(zip(sampled[::2], sampled[1::2])), 5 * 5)
    assert sampled == sample_video_rows(videos[::-1], 1) != sample_video_rows(videos, 2)


@pytest.mark.parametrize(
    ("distinct", "outcome", "outcomes"), [(False, tuple, 5 * 5), (True, frozenset, 10)]
)
def test_product_sampling_is_uniform(spark, distinct, outcome, outcomes):
    videos_df = make_df(spark, "videos", [make_video(row) for row in range(2000)])
    products_df = make_df(
        spark, "products", [product(row * 50_000) for row in range(5)]
    )
    samples_df = bundles.build_random_bundles(
        videos_df,
        products_df,
        posts=PostFormat(bundle_size=2, distinct_products=distinct),
    )
    sampled = [
        row
        for _, _, row in collect_tuples(
            samples_df, "video_row", "draw_no", "product_row"
        )
    ]
    assert_uniform(Counter(map(outcome, zip(sampled[::2], sampled[1::2]))), outcomes)


def test_campaign_tag_permutations_are_equally_likely(spark):
    videos_df = make_df(spark, "videos", [make_video(row) for row in range(2000)])
    captions_df = bundles.caption_videos(
        videos_df, make_df(spark, "products", [product(1)])
    )
    assert_uniform(Counter(collect_tuples(captions_df, "caption")), 24)


def test_selects_three_eligible_shops_with_all_available_products(spark, inputs):
    products = read(spark, inputs, "products")
    available_products = [
        row
        for row in products
        if row["is_uploaded"] is False and (row["stock"] or 0) > 1
    ]
    eligible_shops = defaultdict(dict)
    for (account, shop), members in group_rows(
        available_products, "account", "shop_id"
    ).items():
        if shop is not None and len(members) > 2:
            eligible_shops[account][shop] = [row["product_row"] for row in members]
    samples_by_account = group_rows(
        records(reports.select_product_groups(spark, inputs).orderBy("shop_id")),
        "account",
    )
    assert {account for (account,) in samples_by_account} == eligible_shops.keys()
    for (account,), samples in samples_by_account.items():
        shops = eligible_shops[account]
        assert [sample["pick_no"] for sample in samples] == [1, 2, 3][: len(shops)]
        assert all(
            (sample["members"], sample["account_groups"])
            == (shops[sample["shop_id"]], len(shops))
            for sample in samples
        )


def test_group_sampling_is_uniform_regardless_of_group_size(spark):
    shops = [1] * 3 + [2] * 3 + [3] * 4 + [4] * 20
    products = [
        product(row, shops[row % 30], account=str(row // 30)) for row in range(600 * 30)
    ]
    samples_df = groups.sample_groups(
        make_df(spark, "products", products), "shop_id", count=2
    )
    sampled = [
        shop
        for _, shop in collect_tuples(
            samples_df.select("account", "shop_id").distinct()
        )
    ]
    assert_uniform(Counter(zip(sampled[::2], sampled[1::2])), 6)


def test_group_sampling_supports_custom_count_and_grouping_column(spark):
    products_df = make_df(
        spark, "products", [product(row, keyword="cab"[row % 3]) for row in range(9)]
    )

    def sample_keywords(**kwargs: int) -> list[tuple]:
        return collect_tuples(
            groups.sample_groups(products_df, "keyword", **kwargs)
            .select("pick_no", "keyword")
            .distinct()
        )

    assert len(sample_keywords()) == 1
    assert (
        sample_keywords(count=0)
        == sample_keywords(count=5)
        == [(1, "a"), (2, "b"), (3, "c")]
    )
    assert [pick_no for pick_no, _ in sample_keywords(count=2)] == [1, 2]
    with pytest.raises(ValueError, match="colour"):
        groups.find_available_groups(products_df, "colour")


def test_missing_catalog_returns_no_groups(spark, tmp_path):
    assert reports.select_product_groups(spark, str(tmp_path)).isEmpty()

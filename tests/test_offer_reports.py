"""Tests for page, offer and keyword reports, using hand-computed expected rows."""

from datetime import date

import pytest

from clipshelf import Workspace, jobs, streaming
from clipshelf.plans import offers as offer_plans
from clipshelf.plans import reports
from tests.helpers import timestamp_at, make_df, collect_tuples, write_inputs
from tests.rows import (
    CAPTCHA_HTML,
    make_response_body,
    clip,
    make_collect_run,
    product_url,
    listing,
    make_media_file,
    make_offer,
    make_offer_page,
    product,
    make_results_html,
    make_search_page,
    make_video,
)

PAGES = [
    make_offer_page(0, make_response_body(listing(1), listing(1))),
    make_offer_page(1, "{"),
    make_offer_page(2, make_response_body(listing(2))),
    make_offer_page(1, make_response_body(listing(3)), keyword_pos=1),
    make_offer_page(0, make_response_body(), run_id=2),
] * 2


def test_resume_plan(report):
    runs = [
        make_collect_run(1, keywords="mug,tea-cup", offer_limit=120),
        make_collect_run(2),
        make_collect_run(3),
    ]
    assert report(
        reports.resume_plan,
        collect_runs=runs,
        offer_pages=PAGES,
        offers=[make_offer(1, run_id=3)],
    ) == [
        (1, 0, "ann", "mug", 1, "bad", 2, 70),
        (1, 1, "ann", "tea cup", 0, "missing", 3, 120),
    ]


def test_offer_counts(report):
    assert report(reports.offer_counts, offer_pages=PAGES) == [
        ("all", None, None, None, 5, 2, 2),
        ("page", 1, 0, 0, 1, 1, 2),
        ("page", 1, 0, 1, 1, 0, 0),
        ("page", 1, 0, 2, 1, 0, 0),
        ("page", 1, 1, 1, 1, 0, 0),
        ("page", 2, 0, 0, 1, 1, 0),
        ("run", 1, None, None, 4, 1, 2),
        ("run", 2, None, None, 1, 1, 0),
        ("search", 1, 0, None, 3, 1, 2),
        ("search", 1, 1, None, 1, 0, 0),
        ("search", 2, 0, None, 1, 1, 0),
    ]


def test_stream_page_acceptance(report):
    assert report(streaming.stream_page_acceptance, offer_pages=PAGES[::-1]) == [
        (1, 0, 1, 2, 1, "stopped"),
        (1, 1, 0, 0, 1, "gap"),
        (2, 0, 1, 0, 0, "clear"),
    ]


OFFERS = [
    make_offer(3, stock=300),
    make_offer(2, stock=200),
    make_offer(1, stock=0),
    make_offer(5, product_link=None),
    make_offer(4, product_link=None),
    make_offer(6, account="bob"),
    make_offer(2, stock=200),
]


def test_catalog_rebuild(report):
    rebuilt = report(
        jobs.catalog_rebuild, "account link offer_id stock sightings", offers=OFFERS
    )
    assert rebuilt == [
        ("ann", None, 4, 100, 2),
        ("ann", product_url(1, 1), 2, 200, 2),
        ("bob", product_url(1, 1), 6, 100, 1),
    ]


def test_stream_collect_products(report):
    runs = [make_collect_run(hashtags="a-b")]
    tables = {
        "offers": OFFERS,
        "products": [product(1, account="bob")],
        "collect_runs": runs,
    }
    inserted = report(
        streaming.stream_collect_products,
        "account link offer_id stock hashtags",
        **tables
    )
    assert inserted == [
        ("ann", None, 4, 100, "#ab"),
        ("ann", product_url(1, 1), 2, 200, "#ab"),
    ]


def test_catalog_upsert_metrics(report):
    offers = [
        make_offer(1, 1),
        make_offer(2, 2),
        make_offer(2, 2),
        make_offer(3, 3, run_id=2, stock=0),
        make_offer(4, 2, run_id=3),
    ]
    offers += [
        make_offer(5, run_id=3, product_link=None),
        make_offer(6, run_id=3, product_link=None),
        make_offer(7, account="bob"),
    ]
    products = [product(1), product(2, link=product_url(1, 1))]
    assert report(reports.catalog_upsert_metrics, offers=offers, products=products) == [
        ("ann", 1, 2, 2, 4, 2),
        ("ann", 3, 2, 3, 5, 3),
        ("bob", 1, 0, 1, 1, 1),
    ]


def test_first_eligible_offers(report):
    offers = [
        make_offer(number, number, stock=100 * (number in (2, 5, 6)))
        for number in range(1, 8)
    ]
    offers += [make_offer(8, keyword=""), make_offer(9, keyword="cup", stock=None)]

    def get_first_two_offers(spark, inputs):
        return reports.first_eligible_offers(spark, inputs, count=2)

    first_offers = report(
        get_first_two_offers, "offer_id keyword skipped", offers=offers * 2
    )
    assert first_offers == [(2, "mug", 1), (5, "mug", 3), (8, "", 0)]


def test_offers_within_limit(report):
    runs = [make_collect_run(1, offer_limit=2), make_collect_run(2, offer_limit=0)]
    offers = [
        make_offer(30),
        make_offer(10, stock=0),
        make_offer(10, stock=0),
        make_offer(20),
        make_offer(40, keyword=""),
        make_offer(50, run_id=2),
    ]
    offers += [make_offer(100 + position, run_id=9) for position in range(1, 52)]
    within_limit = report(
        reports.offers_within_limit,
        "offer_id result_pos",
        collect_runs=runs,
        offers=offers,
    )
    assert within_limit == [
        (10, 1),
        (20, 2),
        (40, 1),
        *((100 + position, position) for position in range(1, 51)),
    ]


def test_rate_parse_audit(report):
    rates = [
        ("4,5%", "3%"),
        ("7.5%", "2.5%"),
        ("-5%", " 8 %"),
        ("2.5%", "n/a"),
        ("0.0%", "1%"),
        ("1-2%", "0%"),
    ]
    offers = [
        make_offer(
            offer_id,
            seller_commission_rate=seller_rate,
            default_commission_rate=default_rate,
        )
        for offer_id, (seller_rate, default_rate) in enumerate(rates)
    ]
    assert report(reports.rate_parse_audit, offers=offers * 2) == [
        (0, "4,5%", "3%", 48, 7.5, True),
        (1, "7.5%", "2.5%", 100, 10.0, False),
        (5, "1-2%", "0%", 12, 1.0, True),
    ]


def test_shop_video_plan(report):
    def make_video_fields(*urls: str | None) -> dict:
        return {
            "video_info_list": [
                {"default_format": url and {"url": url}} for url in urls
            ]
        }

    offers = [
        make_offer(1, 1, **make_video_fields("//v/old")),
        make_offer(2, 1, **make_video_fields("//v/a%20b.mp4?x")),
    ]
    offers += [
        make_offer(3, 2, **make_video_fields("//v/e")),
        make_offer(4, 3, **make_video_fields(None, "//v/second")),
        make_offer(5, item_id=None),
    ]
    files = [make_media_file("shop/a b.mp4", 5 * 2**19), make_media_file("shop/e", 0)]
    assert report(reports.shop_video_plan, offers=offers * 2, media_files=files) == [
        (1, "//v/a%20b.mp4?x", "data/videos/shop/a b.mp4", True, 2),
        (2, "//v/e", "data/videos/shop/e", False, None),
        (3, "", None, False, None),
    ]


def test_keyword_funnel(report):
    offers = [
        make_offer(1, 1),
        make_offer(2, 2),
        make_offer(3, 3, stock=0, run_id=2),
        make_offer(4, 2, keyword=""),
    ]
    offers += [
        make_offer(5, 3, keyword=""),
        make_offer(6, 4, keyword=""),
        make_offer(7, keyword="cup", product_link=None),
    ]
    assert report(reports.keyword_funnel, offers=offers * 2, products=[product(1)]) == [
        ("", 1, 3, 3, 2, 3.5),
        ("cup", 1, 1, 1, 0, 0.0),
        ("mug", 2, 3, 2, 1, 1.75),
    ]


def test_threshold_sweep(report):
    offers = [make_offer(1), make_offer(1), make_offer(2)]
    offers += [
        make_offer(3, product_link=None, shopid=None, shop_rating=4.8),
        make_offer(4, stock=9),
    ]
    counts = {
        row[:3]: row[3:] for row in report(reports.threshold_sweep, offers=offers)
    }
    assert len(counts) == 27
    assert [counts[5, 40, 0], counts[10, 45, 30], counts[10, 48, 30]] == [
        (3, 1, 1),
        (3, 1, 1),
        (1, 0, 0),
    ]
    assert counts[15, 40, 0] == counts[5, 40, 100] == (0, 0, 0)


def test_sweep_thresholds_supports_many_combinations(spark):
    offers = [make_offer(sold, historical_sold=sold) for sold in range(150)]
    parsed_df = offer_plans.parse_offers(make_df(spark, "offers", offers))
    sweep_df = offer_plans.sweep_thresholds(
        parsed_df, min_rates=[10], min_rating_tenths=[45], min_sales=range(140)
    )
    assert collect_tuples(sweep_df, "min_sold", "offers", "links") == [
        (sold, 150 - sold, 1) for sold in range(140)
    ]


def test_stale_products(report):
    offers = [
        make_offer(1, 1, stock=4, fetched_at=timestamp_at(days=1), account="bob"),
        make_offer(2, 1),
    ]
    offers += [
        make_offer(3, 2, stock=0),
        make_offer(4, 2),
        make_offer(5, stock=0, product_link=None),
    ]
    products = [
        product(1),
        product(2),
        product(3, link=None),
        product(4, link=product_url(1, 1), account="bob"),
    ]
    videos = [
        make_video(1),
        make_video(2, is_uploaded=None),
        make_video(3, is_uploaded=True),
    ]
    assert report(
        reports.stale_products, offers=offers * 2, products=products, videos=videos
    ) == [
        (1, "ann", product_url(1, 1), 1, timestamp_at(days=1), 4, 1),
        (4, "bob", product_url(1, 1), 1, timestamp_at(days=1), 4, 0),
    ]


def test_sales_velocity(report):
    observations = [
        (1, 0, 10),
        (2, 23, 20),
        (3, 23, 30),
        (4, 24, -1),
        (5, 30, None),
        (6, 96, 40),
        (7, 120, 35),
    ]
    offers = [
        make_offer(offer_id, fetched_at=timestamp_at(hours=hour), historical_sold=sold)
        for offer_id, hour, sold in observations
    ]
    assert report(
        reports.sales_velocity, offers=[*offers, *offers, make_offer(8, 2)]
    ) == [
        (1, date(2024, 3, 8), date(2024, 3, 4), 40, 10, 2.5),
        (1, date(2024, 3, 9), date(2024, 3, 8), 35, -5, -5.0),
    ]


def test_keyword_cover(report):
    items_by_keyword = {
        "": range(9),
        "mug": [1, 2, 3],
        "jug": [1, 2],
        "cup": [3, 4],
        "Zen": [5],
        "pot": [4],
    }
    keyword_item_pairs = [
        (keyword, item) for keyword, items in items_by_keyword.items() for item in items
    ]
    offers = [
        make_offer(offer_id, item, keyword=keyword)
        for offer_id, (keyword, item) in enumerate(keyword_item_pairs)
    ]
    assert report(
        reports.keyword_cover,
        offers=[*offers, *offers, make_offer(99, 9, keyword="bad", stock=0)],
    ) == [
        ("ann", 1, "mug", 3, 3),
        ("ann", 2, "Zen", 1, 4),
        ("ann", 3, "cup", 1, 5),
    ]


def test_frequent_title_words(report):
    titles = ["Mug mug  t-ea", "MUG tea!", "rare"] + [None] * 197
    offers = [
        make_offer(offer_id, name=title, keyword="Mug")
        for offer_id, title in enumerate(titles)
    ]
    assert report(reports.approx_frequent_title_words, offers=offers * 2) == [
        ("mug", 2, True),
        ("tea", 2, False),
    ]


def test_related_requests(report):
    products = [product(1), product(2), product(3)]
    products += [
        product(4, link=product_url(1, 3) + "?x", account="bob"),
        product(5, link="x"),
    ]
    responses = [
        (1, 1, 1, timestamp_at(), None),
        (2, 1, 1, timestamp_at(), {"items": []}),
    ]
    responses += [
        (3, 1, 2, timestamp_at(), {"items": []}),
        (4, 1, 2, timestamp_at(), {}),
    ]
    pending_requests = report(
        reports.related_requests, products=products, related_pages=responses * 2
    )
    assert pending_requests == [(1, 2, 1, "no_list"), (1, 3, 2, "not_asked")]


@pytest.fixture
def landed_runs(tmp_path) -> str:
    """Write inputs for a raw run, a parsed run with a headed browser and extra raw pages, and a run with no data."""
    pages = [
        make_offer_page(
            0,
            make_response_body(
                listing(1), listing(1), listing(2), listing(3), listing(4, stock=0)
            ),
        )
    ]
    pages += [
        make_offer_page(2, make_response_body(listing(5))),
        make_offer_page(0, make_response_body(listing(9)), run_id=2),
    ]
    offers = [
        make_offer(1, 6, run_id=2, stock=0),
        make_offer(2, 7, run_id=2),
        make_offer(3, 8, run_id=2),
    ]
    searches = [
        make_search_page(1, "Acme mug 1", make_results_html(clip(1))),
        make_search_page(2, "Acme mug 1", make_results_html(clip(2), clip(3), clip(2))),
        make_search_page(3, "Acme mug 1", CAPTCHA_HTML),
        make_search_page(4, "Acme mug 2", None),
        make_search_page(5, "Acme mug 2", CAPTCHA_HTML),
        make_search_page(6, "Acme mug 3", make_results_html(clip(4)), account="bob"),
        make_search_page(7, "", make_results_html(), run_id=2),
    ]
    return write_inputs(
        tmp_path,
        collect_runs=[
            make_collect_run(1),
            make_collect_run(2, headed=True),
            make_collect_run(3),
        ],
        offer_pages=pages * 2,
        offers=[
            *offers,
            *offers,
            make_offer(4, run_id=2, keyword="", name=None, shop_name=None),
        ],
        search_pages=searches * 2,
    )


PENDING_ROWS = [
    (1, "Acme mug 2", 1, 2, "captcha"),
    (1, "Acme mug 3", 1, 0, "not_searched"),
    (2, "Acme mug 7", 1, 0, "not_searched"),
]
PENDING_COLUMNS = ("run_id", "search_phrase", "products", "tries", "reason")


def test_pending_video_searches(spark, landed_runs):
    assert (
        collect_tuples(
            reports.pending_video_searches(spark, landed_runs), *PENDING_COLUMNS
        )
        == PENDING_ROWS
    )


def test_collect_run_report(spark, landed_runs, store):
    assert collect_tuples(jobs.collect_run_report(spark, landed_runs, store)) == [
        (1, "ann", "raw", 5, 4, 3, 1, 1, 1, 2),
        (2, "ann", "parsed", 4, 2, 2, 1, 0, 1, 0),
        (3, "ann", "none", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert (
        collect_tuples(
            Workspace(spark, landed_runs, store).read("pending_video_searches"),
            *PENDING_COLUMNS
        )
        == PENDING_ROWS
    )

"""Explicit schemas for the input tables and the tables that jobs maintain.

Input schemas are never inferred, so a column missing from a file reads as null. The *logs* (offer_pages,
offers, search_pages, related_pages, publish_attempts, favorite_actions) have at-least-once delivery
and no ordering guarantee: rows with the same id are exact duplicates.
"""

from dataclasses import dataclass

# One offer as the marketplace sends it. Rates and price are free text.
ITEM_CARD = "batch_item_for_item_card_full"
OFFER_SCHEMA = f"""
    item_id bigint, product_link string, seller_commission_rate string, default_commission_rate string,
    {ITEM_CARD} struct<
        name string, shopid bigint, shop_name string, price string, stock bigint, shop_rating double,
        historical_sold bigint, video_info_list array<struct<default_format struct<url string>>>
    >"""

# The subset of the offers log that the monitoring streams need, omitting the long text fields.
OFFER_METRICS_SCHEMA = f"""
    offer_id bigint, account string, fetched_at timestamp, item_id bigint, seller_commission_rate string,
    default_commission_rate string,
    {ITEM_CARD} struct<price string, stock bigint, shop_rating double, historical_sold bigint>"""

PAGE_KEY = ("run_id", "keyword_pos", "page_no")

# A product's catalog attributes, excluding its account and link.
PRODUCT_DETAIL_COLUMNS = (
    "keyword",
    "hashtags",
    "search_phrase",
    "title",
    "shop_name",
    "stock",
    "est_commission",
    "price",
    "total_rate",
    "seller_rate",
    "default_rate",
    "rating",
    "shop_id",
    "product_id",
)

INPUT_SCHEMAS = {
    "collect_runs": """
        run_id bigint, account string, started_at timestamp, keywords string, offer_limit int,
        hashtags string, headed boolean""",
    "offer_pages": """
        run_id bigint, keyword_pos int, page_no int, keyword string, fetched_at timestamp, body string""",
    "offers": f"""
        offer_id bigint, run_id bigint, account string, keyword string, fetched_at timestamp, {OFFER_SCHEMA}""",
    "search_pages": """
        request_id bigint, run_id bigint, account string, search_phrase string, fetched_at timestamp,
        html string""",
    "related_pages": """
        lookup_id bigint, shop_id bigint, item_id bigint, fetched_at timestamp,
        data struct<items array<struct<shopid bigint, itemid bigint>>>""",
    "products": """
        product_row bigint, account string, keyword string, hashtags string, search_phrase string,
        link string, title string, shop_name string, stock bigint, est_commission double, price double,
        total_rate bigint, seller_rate bigint, default_rate bigint, rating double, shop_id bigint,
        product_id bigint, is_uploaded boolean""",
    "videos": """
        video_row bigint, account string, video_url string, search_phrase string, link string,
        is_uploaded boolean""",
    "media_files": "path string, length bigint, modified_at timestamp",
    "publish_runs": "publish_id bigint, account string, started_at timestamp, video_count int",
    "publish_attempts": """
        attempt_id bigint, publish_id bigint, account string, video_url string, started_at timestamp,
        finished_at timestamp, file_bytes bigint, status string""",
    "favorite_actions": """
        action_id bigint, attempt_id bigint, account string, video_url string, link string,
        is_like boolean, error int, acted_at timestamp""",
    "manual_posts": """
        post_id bigint, account string, entered_at timestamp, video_url string, product_links string,
        caption string""",
}

# The key columns that identify a row in each streamed log.
LOG_KEYS = {
    "offer_pages": PAGE_KEY,
    "offers": ("offer_id",),
    "search_pages": ("request_id",),
    "publish_attempts": ("attempt_id",),
    "favorite_actions": ("action_id",),
}

# These inputs do not exist yet in a new deployment, so a missing one is not an error.
OPTIONAL_INPUTS = frozenset({"products", "videos", "media_files"})


@dataclass(frozen=True)
class Table:
    """A table in the store. An upsert replaces all rows with matching ``key`` values.

    If ``account_order`` is set, the table is partitioned by account and sorted by those columns within each partition.
    ``search_key`` is a string column with Bloom filters, used to look up an account's rows without a full scan.
    """

    name: str
    schema: str | None = None
    key: tuple[str, ...] = ()
    account_order: tuple[str, ...] = ()
    search_key: str | None = None


# The stored catalog also records each product's provenance (a run's raw pages or a parsed offer, whether it
# was streamed, and the offer's position if it came from a raw page), how many times a rebuild saw it, which offer
# last refreshed it, and its related items.
PRODUCTS = Table(
    "products",
    f"""{INPUT_SCHEMAS["products"]},
    run_id bigint, offer_id bigint, sightings bigint, source_offer_id bigint, related string,
    related_count int, streamed boolean, origin struct<run_id bigint, keyword_pos int, page_no int, list_pos int>""",
    key=("product_row",),
    account_order=("product_row",),
    search_key="link",
)

# The stored video list also records the run that found a video, the search request if it was streamed in,
# the attempt that posted it, and whether the attempts stream set its uploaded flag.
VIDEOS = Table(
    "videos",
    f"""{INPUT_SCHEMAS["videos"]},
    run_id bigint, request_id bigint, streamed boolean, attempt_id bigint, uploaded_at timestamp,
    flag_streamed boolean""",
    key=("video_row",),
    account_order=("video_row",),
    search_key="video_url",
)

UNIDENTIFIED_VIDEOS = Table("unidentified_videos", VIDEOS.schema, key=VIDEOS.key)

MEDIA_FILES = Table("media_files", INPUT_SCHEMAS["media_files"], key=("path",))

QUARANTINED_PAGES = Table(
    "quarantined_pages", f"{INPUT_SCHEMAS['offer_pages']}, reason string", key=PAGE_KEY
)

WAITING_PAGES = Table("waiting_pages", INPUT_SCHEMAS["offer_pages"], key=PAGE_KEY)

UNREADABLE_LINES = Table(
    "unreadable_lines", "digest string, body string", key=("digest",)
)

SEARCH_FRONTIERS = Table(
    "search_frontiers",
    "run_id bigint, keyword_pos int, next_page bigint, end_page int, has_kept boolean",
    key=("run_id", "keyword_pos"),
)

REJECTED_LISTINGS = Table(
    "rejected_listings",
    """run_id bigint, keyword_pos int, page_no int, list_pos int, account string, keyword string, name string,
    reasons array<string>""",
    key=PAGE_KEY,
)

COLLECT_LEDGER = Table(
    "collect_ledger",
    """run_id bigint, account string, call_no int, kept_offers bigint, found_videos bigint, products_added bigint,
    videos_added bigint, catalog_rows bigint, video_rows bigint""",
    key=("run_id",),
)

INGESTED_OFFERS = Table(
    "ingested_offers",
    """run_id bigint, keyword_pos int, page_no int, list_pos int, keyword string, item_id bigint,
    product_link string, seller_commission_rate string, default_commission_rate string, name string,
    shopid bigint, shop_name string, price string, stock bigint, shop_rating double,
    historical_sold bigint, shop_videos int""",
    key=PAGE_KEY,
)

REJECTED_OFFERS = Table(
    "rejected_offers",
    "offer_id bigint, account string, keyword string, name string, reasons array<string>",
    key=("offer_id",),
)

SKIPPED_SEARCHES = Table(
    "skipped_searches",
    "request_id bigint, run_id bigint, account string, search_phrase string, reason string",
    key=("request_id",),
)

PUBLISH_DRAWS = Table(
    "publish_draws",
    """publish_id bigint, draw_no bigint, account string, video_row bigint, video_url string, state string,
    bundle array<bigint>, caption string, file string, is_held boolean, links array<string>,
    reason string""",
    key=("publish_id",),
)

PLANNED_POSTS = Table(
    "planned_posts",
    """publish_id bigint, draw_no bigint, account string, video_url string, bundle array<bigint>,
    links array<string>, caption string, file string, is_held boolean""",
    key=("publish_id",),
    account_order=("publish_id", "draw_no"),
)

DROPPED_DRAWS = Table(
    "dropped_draws",
    "publish_id bigint, draw_no bigint, account string, video_row bigint, video_url string, reason string",
    key=("publish_id",),
)

PLAN_TOTALS = Table(
    "plan_totals",
    "publish_id bigint, account string, planned bigint, repeated bigint, dropped bigint",
    key=("publish_id",),
)

WORK_ORDERS = Table(
    "work_orders",
    """post_id bigint, account string, links array<string>, file string, album string, state string,
    caption string""",
    key=("post_id",),
    account_order=("post_id",),
)

MANUAL_CALLS = Table(
    "manual_favorite_calls",
    "post_id bigint, call_no int, account string, is_like boolean, link string, shop_id string, item_id string",
    key=("post_id",),
    account_order=("post_id", "call_no"),
)

# While a collect job is unfinished, holds the maximum product row at the time the job first started.
COLLECT_START = Table("collect_start", "last_product_row bigint")

UNMATCHED_UPLOADS = Table(
    "unmatched_uploads",
    "attempt_id bigint, account string, video_url string",
    key=("attempt_id",),
)

LATEST_OFFERS = Table(
    "latest_offers",
    """item_id bigint, offer_id bigint, raw_price bigint, seller_rate bigint, stock bigint,
    first_seen timestamp, last_seen timestamp""",
    key=("item_id",),
)

DAILY_REJECTIONS = Table(
    "daily_rejections",
    """account string, day date, offers bigint, eligible bigint, unparseable bigint, low_rate bigint,
    low_rating bigint, low_sales bigint, low_stock bigint""",
    key=("account", "day"),
)

SEARCH_PROGRESS = Table(
    "search_progress",
    """run_id bigint, keyword_pos int, accepted_pages bigint, accepted_offers bigint, held_pages bigint,
    state string""",
    key=("run_id", "keyword_pos"),
)

ATTEMPT_FAVORITES = Table(
    "attempt_favorites",
    "attempt_id bigint, account string, marked bigint, unmarked bigint, failed bigint",
    key=("attempt_id",),
)

# A session is keyed by the time slot it starts in, since a late-arriving attempt can shift its exact start.
PUBLISH_SESSIONS = Table(
    "publish_sessions",
    """account string, session_start timestamp, last_start timestamp, attempts bigint, uploaded bigint,
    cancelled bigint, slot bigint""",
    key=("account", "slot"),
)

# Schemas of the journals in which streams track the records they have already processed.
JOURNAL_SCHEMAS = {
    "seen_pages": "run_id bigint, keyword_pos int, page_no int, offers int",
    "seen_attempts": "attempt_id bigint, account string, started_at timestamp, is_uploaded boolean, slot bigint",
    "posting_events": "kind string, event_id bigint, account string, video_url string, micros bigint, slot bigint",
}

STORED_TABLES = {
    table.name: table
    for table in (
        PRODUCTS,
        VIDEOS,
        UNIDENTIFIED_VIDEOS,
        MEDIA_FILES,
        QUARANTINED_PAGES,
        WAITING_PAGES,
        UNREADABLE_LINES,
        SEARCH_FRONTIERS,
        REJECTED_LISTINGS,
        COLLECT_LEDGER,
        INGESTED_OFFERS,
        REJECTED_OFFERS,
        SKIPPED_SEARCHES,
        PUBLISH_DRAWS,
        PLANNED_POSTS,
        DROPPED_DRAWS,
        PLAN_TOTALS,
        WORK_ORDERS,
        MANUAL_CALLS,
        UNMATCHED_UPLOADS,
        LATEST_OFFERS,
        DAILY_REJECTIONS,
        SEARCH_PROGRESS,
        ATTEMPT_FAVORITES,
        PUBLISH_SESSIONS,
    )
}

"""Factories for test input rows, valid unless overridden. All names, URLs and pages are synthetic."""

import json

from clipshelf.schemas import ITEM_CARD
from tests.helpers import timestamp_at

_CARD_FIELDS = (
    "name",
    "shopid",
    "shop_name",
    "price",
    "stock",
    "shop_rating",
    "historical_sold",
    "video_info_list",
)

PANEL_HTML = '<div id="tabs-0-panel-search_video">'
CAPTCHA_HTML = '<div id="verify-ele"></div>'


def product_url(shop: int, item: int) -> str:
    return f"https://market.example/product/{shop}/{item}"


def clip(clip_id: int, creator: str = "maker") -> str:
    return f"https://clips.example/@{creator}/video/{clip_id}"


def listing(item: int = 1, **changes) -> dict:
    """Build a raw marketplace offer whose defaults sit exactly at every eligibility threshold."""
    fields = {
        "item_id": item,
        "product_link": product_url(1, item),
        "seller_commission_rate": "7%",
        "default_commission_rate": "3%",
        "name": f"Acme mug {item}",
        "shopid": 1,
        "shop_name": "Acme Store",
        "price": "2500000",
        "stock": 100,
        "shop_rating": 4.5,
        "historical_sold": 30,
        "video_info_list": [],
    } | changes
    card = {name: fields.pop(name) for name in _CARD_FIELDS}
    return {ITEM_CARD: card} | fields


def make_offer(offer_id: int, item: int = 1, **changes) -> dict:
    metadata = {
        "offer_id": offer_id,
        "run_id": 1,
        "account": "ann",
        "keyword": "mug",
        "fetched_at": timestamp_at(),
    }
    return metadata | listing(item, **changes)


def make_response_body(*listings: dict | None) -> str:
    return json.dumps({"code": 0, "data": {"list": listings}})


def make_offer_page(page_no: int, response_body: str | None, **changes) -> dict:
    request = {
        "run_id": 1,
        "keyword_pos": 0,
        "page_no": page_no,
        "keyword": "mug",
        "fetched_at": timestamp_at(),
    }
    return request | {"body": response_body} | changes


def make_collect_run(run_id: int = 1, **changes) -> dict:
    return {
        "run_id": run_id,
        "account": "ann",
        "started_at": timestamp_at(),
        "keywords": "mug",
    } | changes


def make_results_html(*urls: str) -> str:
    return (
        PANEL_HTML
        + "".join(f'<div><a href="{url}">clip</a></div>' for url in urls)
        + "</div>"
    )


def make_search_page(
    request_id: int, phrase: str | None, html: str | None, **changes
) -> dict:
    request = {
        "request_id": request_id,
        "run_id": 1,
        "account": "ann",
        "fetched_at": timestamp_at(),
    }
    return request | {"search_phrase": phrase, "html": html} | changes


def product(row: int, shop: int = 1, **changes) -> dict:
    return {
        "product_row": row,
        "account": "ann",
        "keyword": "mug",
        "search_phrase": f"Acme mug {row}",
        "link": product_url(shop, row),
        "title": f"Acme mug {row}",
        "shop_name": "Acme Store",
        "stock": 5,
        "est_commission": 1.75,
        "price": 25.0,
        "total_rate": 10,
        "seller_rate": 7,
        "default_rate": 3,
        "rating": 4.5,
        "shop_id": shop,
        "product_id": row,
        "is_uploaded": False,
    } | changes


def make_video(row: int, shop: int = 1, **changes) -> dict:
    base_row = {
        "video_row": row,
        "account": "ann",
        "video_url": clip(row),
        "link": product_url(shop, 1),
    }
    return base_row | {"is_uploaded": False} | changes


def make_media_file(name: str, length: int) -> dict:
    return {
        "path": f"data/videos/{name}",
        "length": length,
        "modified_at": timestamp_at(),
    }


def make_publish_run(
    publish_id: int, video_count: int | None, account: str = "ann"
) -> dict:
    return {
        "publish_id": publish_id,
        "account": account,
        "started_at": timestamp_at(),
        "video_count": video_count,
    }


def make_attempt(
    attempt_id: int, url: str | None, status: str | None = "uploaded", **changes
) -> dict:
    base_row = {
        "attempt_id": attempt_id,
        "publish_id": 1,
        "account": "ann",
        "started_at": timestamp_at(),
    }
    return base_row | {"video_url": url, "status": status} | changes


def make_api_call(action_id: int, url: str | None, **changes) -> dict:
    base_row = {
        "action_id": action_id,
        "account": "ann",
        "video_url": url,
        "acted_at": timestamp_at(),
    }
    return base_row | {"link": product_url(1, 1), "is_like": True, "error": 0} | changes

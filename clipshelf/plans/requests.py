"""Build paginated requests from the parameters of each collect run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from clipshelf.functions.text import keyword_list
from clipshelf.operators.expand import repeat_rows
from clipshelf.plans.pages import SEARCH_KEY, find_search_stops, summarize_pages
from clipshelf.settings import DEFAULT_OFFER_LIMIT, PAGE_SIZE


def build_keyword_searches(runs: DataFrame) -> DataFrame:
    """Return one row per run and input keyword, with the offer limit (``wanted``) and page count (``pages``).

    A run with an offer limit of zero still requests one empty page.
    """
    offer_limit_sql = f"greatest(coalesce(offer_limit, {DEFAULT_OFFER_LIMIT}), 0)"
    return runs.select(
        "run_id",
        "account",
        posexplode(keyword_list("keywords")).alias("keyword_pos", "keyword"),
        expr(f"{offer_limit_sql} as wanted"),
        expr(f"greatest(ceil({offer_limit_sql} / {PAGE_SIZE}), 1) as pages"),
    )


def build_page_requests(runs: DataFrame) -> DataFrame:
    """Return one row per page to fetch. All pages of a search are full except the last, which holds the remainder."""
    return repeat_rows(build_keyword_searches(runs), "pages", "page").selectExpr(
        *SEARCH_KEY,
        "int(page) as page_no",
        "account",
        "keyword",
        f"int(page * {PAGE_SIZE}) as page_offset",
        f"int(least({PAGE_SIZE}, wanted - page * {PAGE_SIZE})) as page_limit",
    )


def find_unfinished_searches(
    runs: DataFrame, offer_pages: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the resume page, reason, and remaining page and offer counts for each incomplete search.

    Runs whose offers were ingested already parsed are excluded, since no raw pages are expected for them.
    """
    raw_runs = runs.join(offers.select("run_id").distinct(), "run_id", "anti")
    return (
        build_keyword_searches(raw_runs)
        .join(find_search_stops(summarize_pages(offer_pages)), list(SEARCH_KEY), "left")
        .fillna({"stop_page": 0, "stop_landed": False})
        .filter("stop_page < pages")
        .selectExpr(
            *SEARCH_KEY,
            "account",
            "keyword",
            "int(stop_page) as resume_page",
            "if(stop_landed, 'bad', 'missing') as reason",
            "pages - stop_page as pages_left",
            f"wanted - stop_page * {PAGE_SIZE} as offers_left",
        )
    )

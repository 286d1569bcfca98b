"""Validate raw offer response pages and extract their offers.

A page is *valid* when its body is JSON with an array at ``data.list``. A search is read from page 0
and stops at the first missing or invalid page, because the results on later pages may have
shifted. The pages before this stop page are *accepted*.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, bool_or, col, expr, min_by, when

from clipshelf.functions.responses import offer_list, skim_body
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import checkpoint_rows
from clipshelf.operators.projection import with_columns_once
from clipshelf.plans.offers import unnest_offers
from clipshelf.schemas import PAGE_KEY

SEARCH_KEY = ("run_id", "keyword_pos")
OFFER_POSITION = (*PAGE_KEY, "list_pos")


def summarize_pages(offer_pages: DataFrame) -> DataFrame:
    """Return one narrow row per page with ``keyword``, ``is_json`` and, for valid pages, the ``offers`` count.

    Response bodies are parsed in the scan stage and never shuffled.
    """
    summaries = with_columns_once(offer_pages, {"skimmed": skim_body("body")})
    return summaries.select(*PAGE_KEY, "keyword", "skimmed.*").distinct()


def find_search_stops(summaries: DataFrame) -> DataFrame:
    """Return each search's ``stop_page`` and whether that page was received (``stop_landed``).

    The stop page is either page 0 or directly follows a received page. Each page emits those two candidates,
    and the lowest number without a valid page is selected, which avoids sorting each search.
    """
    candidates = summaries.selectExpr(
        *SEARCH_KEY,
        """stack(3,
            bigint(page_no), true, offers is not null,
            page_no + 1L, false, false,
            0L, false, false
        ) as (number, landed, good)""",
    )
    return (
        candidates.filter("number >= 0")
        .groupBy(*SEARCH_KEY, "number")
        .agg(bool_or("landed").alias("landed"), bool_or("good").alias("good"))
        .filter("not good")
        .groupBy(*SEARCH_KEY)
        .agg(
            F.min("number").alias("stop_page"),
            min_by("landed", "number").alias("stop_landed"),
        )
    )


def classify_pages(offer_pages: DataFrame) -> DataFrame:
    """Assign each page a ``status``: ``not_json``, ``no_list``, ``after_stop`` or ``accepted``."""
    summaries = checkpoint_rows(summarize_pages(offer_pages))
    return lookup(summaries, find_search_stops(summaries), SEARCH_KEY).selectExpr(
        *PAGE_KEY,
        "keyword",
        """case
            when not is_json then 'not_json'
            when offers is null then 'no_list'
            when page_no < 0 or page_no > stop_page then 'after_stop'
            else 'accepted'
        end as status""",
        "offers",
    )


def search_progress(summaries: DataFrame) -> DataFrame:
    """Compute each search's progress and state: ``stopped`` (invalid page), ``gap`` (missing page) or ``clear``."""
    return (
        lookup(summaries, find_search_stops(summaries), SEARCH_KEY)
        .withColumn("accepted", expr("page_no >= 0 and page_no < stop_page"))
        .groupBy(*SEARCH_KEY)
        .agg(
            expr("count_if(accepted) as accepted_pages"),
            expr("sum(if(accepted, offers, 0)) as accepted_offers"),
            expr("count_if(offers is not null and not accepted) as held_pages"),
            expr("""case
                    when bool_or(stop_landed) then 'stopped'
                    when bool_or(page_no > stop_page) then 'gap'
                    else 'clear'
                end as state"""),
        )
    )


def count_offers(statuses: DataFrame) -> DataFrame:
    """Count pages, accepted pages and accepted offers at four rollup levels: page, search, run and all."""
    counts = statuses.selectExpr(
        *PAGE_KEY,
        "1 as pages",
        "int(status = 'accepted') as accepted_pages",
        "if(status = 'accepted', offers, 0) as offers",
    )
    # A rollup of empty input has no grand total; this row guarantees one and is excluded from the other levels.
    zero_row = statuses.sparkSession.sql(
        "select 0 as pages, 0 as accepted_pages, 0 as offers"
    )
    level_sql = "case grouping_id() when 0 then 'page' when 1 then 'search' when 3 then 'run' else 'all' end"
    return (
        counts.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*PAGE_KEY)
        .agg(
            expr(level_sql).alias("level"),
            *(F.sum(name).alias(name) for name in zero_row.columns),
        )
        .filter("run_id is not null or level = 'all'")
        .select("level", *PAGE_KEY, *zero_row.columns)
    )


def decode_pages(offer_pages: DataFrame, statuses: DataFrame) -> DataFrame:
    """Enrich the ``classify_pages`` output with parsed ``offers`` if accepted, or the raw ``body`` if rejected.

    This is the only shuffle of the bodies, so join any other page-level data to ``statuses`` beforehand.
    """
    bodies = offer_pages.drop("keyword").dropDuplicates(list(PAGE_KEY))
    is_accepted = expr("status = 'accepted'")
    content_cols = {
        "offers": when(is_accepted, offer_list("body")),
        "body": when(~is_accepted, col("body")),
    }
    # Force a sort-merge join: bodies compress so well that Spark could underestimate their size and broadcast them.
    return bodies.join(statuses.hint("merge"), list(PAGE_KEY)).withColumns(content_cols)


def get_rejected_pages(decoded_pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine, with their body and rejection ``reason``."""
    rejected = decoded_pages.filter("status != 'accepted'")
    return rejected.selectExpr(
        *PAGE_KEY, "keyword", "fetched_at", "body", "status as reason"
    )


def explode_offers(decoded_pages: DataFrame) -> DataFrame:
    """Explode accepted pages into one row per offer, with its ``list_pos`` and the page metadata."""
    # For a non-outer explode Spark infers a filter on the array size, which would parse each body again.
    exploded = decoded_pages.selectExpr(
        "*", "posexplode_outer(offers) as (list_pos, offer)"
    )
    return (
        exploded.filter("list_pos is not null")
        .select("*", "offer.*")
        .drop("status", "body", "offers", "offer")
    )


def flatten_offers(offers: DataFrame) -> DataFrame:
    """Flatten nested offer fields and replace the video list with its size, leaving other values unchanged."""
    return (
        unnest_offers(offers)
        .withColumn("shop_videos", array_size("video_info_list"))
        .drop("video_info_list")
    )

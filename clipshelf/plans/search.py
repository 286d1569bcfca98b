"""Video search for products: build search URLs and extract video links from the result pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit, max_by, when

from clipshelf.functions import markup
from clipshelf.functions.dates import utc_day
from clipshelf.functions.dictionary import replace_terms
from clipshelf.functions.urls import percent_encode
from clipshelf.operators.graph import connected_components
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.picks import first_per_key, last_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.operators.skew import salted_lookup
from clipshelf.settings import Sites

PHRASE_KEY = ("account", "search_phrase")
RUN_PHRASE_KEY = ("run_id", *PHRASE_KEY)

_OUTCOMES = ("captcha", "no_panel", "no_links", "with_links")


def _with_search_url(phrases: DataFrame, sites: Sites) -> DataFrame:
    """Add each phrase's ``query_text`` (after term replacement) and the corresponding ``search_url``."""
    query = replace_terms("search_phrase", sites.word_swaps)
    url = concat(lit(sites.search_url_prefix), percent_encode("query_text"))
    return phrases.withColumn("query_text", query).withColumn("search_url", url)


def build_search_urls(products: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Build one search URL per distinct phrase, with the number of products that share the phrase."""
    products_with_phrase = products.filter("search_phrase is not null")
    phrase_counts = products_with_phrase.groupBy("search_phrase").agg(
        count("*").alias("products")
    )
    return _with_search_url(phrase_counts, sites).select(
        "search_phrase", "query_text", "search_url", "products"
    )


def parse_search_results(search_pages: DataFrame, sites: Sites = Sites()) -> DataFrame:
    """Parse each saved page's HTML into an ``outcome`` and video ``links``, deduplicated by request.

    Links are extracted from the results panel only, in document order. They are null for unusable pages
    (outcome ``captcha`` or ``no_panel``). Pages are parsed before deduplication to avoid shuffling
    the HTML.
    """
    marker_columns = {
        "has_captcha": markup.find_div_position("tags", sites.captcha_id) > 0,
        "panel": markup.find_div_position("tags", sites.results_panel_id),
    }
    pages_with_tags = search_pages.withColumn(
        "tags", markup.extract_div_and_anchor_tags("html")
    ).withColumns(marker_columns)
    hrefs = markup.extract_hrefs(markup.tags_inside_div(col("tags"), col("panel")))
    links = F.filter(hrefs, lambda href: href.startswith(sites.video_url_prefix))
    outcome_expr = """case
        when has_captcha then 'captcha'
        when links is null then 'no_panel'
        when size(links) = 0 then 'no_links'
        else 'with_links'
    end"""
    return (
        with_columns_once(
            pages_with_tags,
            {"links": when(expr("panel > 0 and not has_captcha"), links)},
        )
        .selectExpr(
            "request_id",
            *RUN_PHRASE_KEY,
            "fetched_at",
            f"{outcome_expr} as outcome",
            "links",
        )
        .dropDuplicates(["request_id"])
    )


def explode_result_links(results: DataFrame) -> DataFrame:
    """Explode search results into one row per link, with its position on the page."""
    exploded = results.selectExpr("*", "posexplode(links) as (link_pos, video_url)")
    return exploded.select("request_id", "link_pos", "search_phrase", "video_url")


def compute_daily_health(results: DataFrame) -> DataFrame:
    """Count searches by outcome, and the links they returned, per UTC day."""
    return results.groupBy(utc_day("fetched_at").alias("day")).agg(
        count("*").alias("pages"),
        *(
            expr(f"count_if(outcome = '{outcome}') as {outcome}")
            for outcome in _OUTCOMES
        ),
        expr("zeroifnull(sum(array_size(links))) as links"),
    )


def with_search_outcomes(phrases: DataFrame, results: DataFrame) -> DataFrame:
    """Add the attempt count (``tries``) and the ``links`` of the latest usable result, if any, to each run's phrases.

    ``reason`` is the outcome of the latest attempt, or ``not_searched``.
    """
    search_stats = results.groupBy(*RUN_PHRASE_KEY).agg(
        count("*").alias("tries"),
        expr("max_by(links, if(links is null, null, request_id)) as links"),
        max_by("outcome", "request_id").alias("reason"),
    )
    return phrases.join(search_stats, list(RUN_PHRASE_KEY), "left").fillna(
        {"tries": 0, "reason": "not_searched"}
    )


def find_unanswered_searches(
    search_outcomes: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Return the phrases from ``with_search_outcomes`` that have no usable result yet, with their search URLs."""
    unanswered = _with_search_url(search_outcomes.filter("links is null"), sites)
    return unanswered.select(
        *RUN_PHRASE_KEY, "search_url", "products", "tries", "reason"
    )


def find_phrase_owners(
    products: DataFrame,
    keys: Sequence[str] = PHRASE_KEY,
    order_by: Sequence[str] = ("product_row",),
) -> DataFrame:
    """Return the ``link`` of the first product with each phrase, which owns all videos found for that phrase."""
    products_with_phrase = products.filter("search_phrase is not null").select(
        *keys, "link", *order_by
    )
    return first_per_key(products_with_phrase, keys, order_by).drop(*order_by)


def match_results(
    results: DataFrame, owners: DataFrame, search_pages: DataFrame
) -> DataFrame:
    """Add the owning product's ``link`` to each result, and a ``reason`` to unusable results.

    Skewed join keys are detected on the source ``search_pages``, so counting them requires no HTML parsing.
    """
    join_keys = [name for name in owners.columns if name != "link"]
    reason_expr = "case when links is null then outcome when is_owned is null then 'unmatched_phrase' end"
    flagged_owners = owners.withColumn("is_owned", lit(True))
    matched_results = salted_lookup(
        results, flagged_owners, join_keys, ["request_id"], census=search_pages
    )
    return matched_results.withColumn("reason", expr(reason_expr)).drop("is_owned")


def build_video_rows(matched_results: DataFrame) -> DataFrame:
    """Build one video list row per link of each usable result, with its ``link_pos``."""
    return (
        matched_results.filter("reason is null")
        .selectExpr("*", "posexplode(links) as (link_pos, video_url)")
        .drop("fetched_at", "outcome", "links", "reason")
    )


def keep_latest_results(matched_results: DataFrame) -> DataFrame:
    """Keep the latest usable result per run and phrase.

    ``first_request`` is the earliest usable request, which preserves the phrase's position in the run's search order.
    """
    usable_results = matched_results.filter("reason is null")
    return last_per_key(
        usable_results,
        RUN_PHRASE_KEY,
        ["request_id"],
        first_request=F.min("request_id"),
    )


def cluster_phrases(results: DataFrame) -> DataFrame:
    """Cluster phrases that are connected by shared videos, directly or transitively.

    Each phrase of a video gets an edge to that video's minimum phrase, which connects them without generating all pairs.
    """
    phrase_videos = written(
        results.filter("search_phrase is not null")
        .selectExpr("search_phrase as source", "explode(links) as video_url")
        .filter("contains(video_url, '/video/')")
    )
    min_phrases = phrase_videos.groupBy("video_url").agg(
        F.min("source").alias("target")
    )
    clusters = connected_components(lookup(phrase_videos, min_phrases, ["video_url"]))
    return clusters.toDF("search_phrase", "cluster_phrase", "cluster_size")

"""Incremental processing of search pages that may arrive out of order.

A search's *frontier* tracks its progress: ``next_page`` (all earlier pages were accepted), ``end_page`` (the first
invalid page) and ``has_kept`` (whether any offer was kept). Only valid pages between the two need to be buffered.
Every step is an aggregation or a page-level join, so skew toward a single search is tolerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import written
from clipshelf.plans.pages import SEARCH_KEY, find_search_stops, summarize_pages
from clipshelf.schemas import PAGE_KEY


def with_frontiers(
    new_pages: DataFrame, buffered_pages: DataFrame, frontiers: DataFrame
) -> DataFrame:
    """Return one summary row per new or buffered (``was_waiting``) page, joined to its search's current frontier."""
    buffered_summaries = buffered_pages.selectExpr(
        *PAGE_KEY, "keyword", "true as is_json", "0 as offers", "true as was_waiting"
    )
    summaries = (
        summarize_pages(new_pages)
        .withColumn("was_waiting", lit(False))
        .unionByName(buffered_summaries)
        .groupBy(*PAGE_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in buffered_summaries.columns
                if name not in PAGE_KEY
            )
        )
    )
    return written(
        lookup(summaries, frontiers, SEARCH_KEY).fillna(
            {"next_page": 0, "has_kept": False}
        )
    )


def advance_frontiers(summaries: DataFrame) -> DataFrame:
    """Return the updated frontier of each search in the output of ``with_frontiers``."""
    relative_pages = summaries.withColumn("page_no", col("page_no") - col("next_page"))
    searches = summaries.groupBy(*SEARCH_KEY, "next_page", "has_kept").agg(
        expr(
            "min(least(end_page, if(offers is null and page_no >= 0, page_no, null))) as end_page"
        )
    )
    return searches.join(
        find_search_stops(relative_pages), list(SEARCH_KEY)
    ).selectExpr(
        *SEARCH_KEY, "next_page + stop_page as next_page", "end_page", "has_kept"
    )


def get_status_changes(summaries: DataFrame, updated_frontiers: DataFrame) -> DataFrame:
    """Return the pages that need processing, each with its ``status``.

    The status is one of those from ``classify_pages``, ``waiting``, or ``done``. A ``done`` page was accepted earlier
    but is still buffered because processing was interrupted before it was removed.
    """
    status_sql = """case
        when not is_json then 'not_json'
        when offers is null then 'no_list'
        when page_no < 0 or page_no > end_page then 'after_stop'
        when page_no < accepted_before then 'done'
        when page_no < next_page then 'accepted'
        else 'waiting'
    end"""
    previous_state = summaries.drop("end_page").withColumnRenamed(
        "next_page", "accepted_before"
    )
    classified_pages = lookup(
        previous_state, updated_frontiers.drop("has_kept"), SEARCH_KEY
    ).withColumn("status", expr(status_sql))
    return classified_pages.filter(
        "status != if(was_waiting, 'waiting', 'done')"
    ).select(*PAGE_KEY, "keyword", "status", "offers", "was_waiting", "has_kept")


def with_has_kept(updated_frontiers: DataFrame, kept_offers: DataFrame) -> DataFrame:
    """Set ``has_kept`` on the frontiers of searches that have at least one row in ``kept_offers``."""
    flagged = flag_matches(updated_frontiers, kept_offers, SEARCH_KEY, "keeps_now")
    return flagged.withColumn("has_kept", expr("has_kept or keeps_now")).drop(
        "keeps_now"
    )

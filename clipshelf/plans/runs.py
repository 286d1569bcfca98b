"""End-to-end reconciliation of collect runs, whether their offers landed as raw pages or already parsed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, when

from clipshelf.functions import text
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.picks import first_per_key
from clipshelf.plans.offers import is_eligible, parse_offers
from clipshelf.plans.pages import decode_pages, explode_offers, classify_pages
from clipshelf.plans.search import RUN_PHRASE_KEY
from clipshelf.settings import Eligibility

_COUNT_COLUMNS = [
    "offers",
    "kept",
    "phrases",
    "answered",
    "failed",
    "unsearched",
    "videos",
]


def with_landing_type(
    runs: DataFrame, offers: DataFrame, offer_pages: DataFrame
) -> DataFrame:
    """Return each run's ``landing`` type: parsed if it has any parsed offer, else raw if it has a page, else none."""
    flagged = flag_matches(
        flag_matches(runs, offers, ["run_id"], "is_parsed"),
        offer_pages,
        ["run_id"],
        "is_raw",
    )
    landing_expr = "case when is_parsed then 'parsed' when is_raw then 'raw' else 'none' end as landing"
    return flagged.selectExpr(
        "run_id", "account", "headed is true as headed", landing_expr
    )


def get_received_offers(
    classified_runs: DataFrame,
    offers: DataFrame,
    offer_pages: DataFrame,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Return the deduplicated offers for the runs from ``with_landing_type``.

    Each offer has its ``search``, its position in that search (``place``) and, if eligible, its search phrase.
    """
    phrase = when(
        is_eligible(rules),
        text.search_phrase("shop_name", text.clean_title(text.null_to_empty("name"))),
    )
    parsed_offers = parse_offers(offers).withColumn("search_phrase", phrase)
    raw_offers = parse_offers(
        explode_offers(decode_pages(offer_pages, classify_pages(offer_pages)))
    )
    all_offers = (
        parsed_offers.selectExpr(
            "run_id",
            "'parsed' as landing",
            "keyword as search",
            "offer_id as place",
            "search_phrase",
        )
        .distinct()
        .union(
            raw_offers.withColumn("search_phrase", phrase).selectExpr(
                "run_id",
                "'raw'",
                "string(keyword_pos)",
                "shiftleft(bigint(page_no), 32) + list_pos",
                "search_phrase",
            )
        )
    )
    return lookup(all_offers, classified_runs, ["run_id", "landing"], "inner")


def count_kept_phrases(received_offers: DataFrame) -> DataFrame:
    """Count the kept ``products`` per run and search phrase.

    A headed run (one with a visible browser) keeps only the first eligible offer of each search.
    """
    eligible_offers = received_offers.filter("search_phrase is not null")
    first_headed_offers = first_per_key(
        eligible_offers.filter("headed"), ["run_id", "search"], ["place"]
    )
    kept_offers = eligible_offers.filter("not headed").unionByName(first_headed_offers)
    return kept_offers.groupBy(*RUN_PHRASE_KEY).agg(count("*").alias("products"))


def reconcile_runs(
    runs: DataFrame, received_offers: DataFrame, search_outcomes: DataFrame
) -> DataFrame:
    """Return per-run counts of received and kept offers, phrases by search outcome, and distinct videos."""
    offer_counts = received_offers.groupBy("run_id").agg(count("*").alias("offers"))
    phrase_counts = search_outcomes.groupBy("run_id").agg(
        F.sum("products").alias("kept"),
        count("*").alias("phrases"),
        count("links").alias("answered"),
        expr("count_if(links is null and tries > 0) as failed"),
        expr("count_if(tries = 0) as unsearched"),
    )
    links = search_outcomes.selectExpr("run_id", "explode(links) as link")
    video_counts = links.groupBy("run_id").agg(count_distinct("link").alias("videos"))
    for counts in (offer_counts, phrase_counts, video_counts):
        runs = runs.join(counts, "run_id", "left")
    return runs.fillna(0, _COUNT_COLUMNS).select(
        "run_id", "account", "landing", *_COUNT_COLUMNS
    )

"""Build and refresh product catalogs. A catalog has one row per account and link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import checkpoint_rows
from clipshelf.operators.merge import get_updated_rows
from clipshelf.operators.ordered import running_totals_by_id
from clipshelf.operators.picks import first_per_key, last_per_key
from clipshelf.plans.offers import (
    OBSERVATION_ORDER,
    OFFER_TERM_COLUMNS,
    to_catalog_rows,
    build_first_products,
    is_eligible,
    parse_offers,
    rejection_reasons,
)
from clipshelf.plans.pages import (
    OFFER_POSITION,
    SEARCH_KEY,
    decode_pages,
    explode_offers,
    classify_pages,
)
from clipshelf.settings import Eligibility

CATALOG_KEY = ("account", "link")


def select_run_arguments(runs: DataFrame) -> DataFrame:
    """Select the run columns needed to process its pages."""
    return runs.selectExpr("run_id", "account", "hashtags", "headed is true as headed")


def join_pages_to_runs(offer_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Decode pages and add their run's ``account``, ``hashtags`` and ``headed`` (null for unknown runs)."""
    return decode_pages(
        offer_pages,
        lookup(classify_pages(offer_pages), select_run_arguments(runs), ["run_id"]),
    )


def parse_run_offers(
    run_pages: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Parse the offers on accepted pages of known runs and add their rejection ``reasons``."""
    return parse_offers(
        explode_offers(run_pages.filter("account is not null"))
    ).withColumn("reasons", rejection_reasons(rules))


def select_kept_products(run_offers: DataFrame) -> DataFrame:
    """Select the products each run retains, with their position in collection order.

    A headed browser run needs a captcha solved manually for each video search, so it retains only
    the first eligible offer per keyword.
    """
    products = to_catalog_rows(
        run_offers.filter("size(reasons) = 0"), [*OFFER_POSITION, "headed"]
    )
    headed_products = first_per_key(
        products.filter("headed"), SEARCH_KEY, ["page_no", "list_pos"]
    )
    return products.filter("not headed").unionByName(headed_products).drop("headed")


def rebuild_catalogs(
    parsed_offers: DataFrame, runs: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Rebuild catalogs from the full offer history, with each link's first eligible offer and ``sightings`` count."""
    return build_first_products(
        parsed_offers, runs, rules, sightings=count_distinct("offer_id")
    )


def compute_merge_history(
    parsed_offers: DataFrame, products: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Compute the row counts for each run's merge into its account's catalog, as if runs were merged sequentially.

    No merge is executed: each new link is attributed to the first run that found it, and the catalog
    size is derived from the running total of those inserts.
    """
    incoming = parsed_offers.filter(is_eligible(rules)).selectExpr(
        "account", "product_link as link", "run_id", "offer_id"
    )
    links = (
        incoming.unionByName(
            products.select(*CATALOG_KEY, "product_row"), allowMissingColumns=True
        )
        .groupBy(*CATALOG_KEY)
        .agg(F.min("run_id").alias("run_id"), count("product_row").alias("stored_rows"))
    )
    inserts = links.filter("stored_rows = 0").selectExpr(
        "account", "run_id", "0 as new_rows", "1 as added"
    )
    distinct_offers = (
        incoming.drop("link")
        .distinct()
        .selectExpr("account", "run_id", "1 as new_rows", "0 as added")
    )
    run_counts = (
        inserts.union(distinct_offers)
        .groupBy("account", "run_id")
        .agg(F.sum("new_rows").alias("new_rows"), F.sum("added").alias("added"))
    )
    history = running_totals_by_id(
        checkpoint_rows(run_counts), ["account"], "run_id", ["new_rows", "added"]
    )
    stored_counts = products.groupBy("account").agg(
        count("*").alias("stored_rows"),
        expr("count(distinct struct(link)) as stored_links"),
    )
    return (
        lookup(history, stored_counts, ["account"])
        .fillna(0, ["stored_rows", "stored_links"])
        .withColumn(
            "existing_rows",
            expr("if(new_rows_before = 0, stored_rows, stored_links + added_before)"),
        )
        .selectExpr(
            "account",
            "run_id",
            "existing_rows",
            "new_rows",
            "existing_rows + new_rows as merged_rows",
            "stored_links + added_before + added as distinct_rows",
        )
    )


def refresh_products(products: DataFrame, parsed_offers: DataFrame) -> DataFrame:
    """Return the stored products updated by their link's latest valid offer from any account."""
    valid_offers = parsed_offers.filter(
        "stock is not null and total_rate is not null and raw_price is not null"
    )
    terms = valid_offers.selectExpr(
        "product_link as link", *OBSERVATION_ORDER, *OFFER_TERM_COLUMNS
    )
    latest = last_per_key(terms, ["link"], OBSERVATION_ORDER).selectExpr(
        "link", *OFFER_TERM_COLUMNS, "offer_id as source_offer_id"
    )
    return get_updated_rows(products, latest, ["link"])


def find_stale_products(
    products: DataFrame,
    parsed_offers: DataFrame,
    videos: DataFrame,
    rules: Eligibility = Eligibility(),
) -> DataFrame:
    """Find products whose link's latest offer is ineligible, with a count of their pending videos."""
    observations = parsed_offers.select(
        col("product_link").alias("link"),
        *OBSERVATION_ORDER,
        "stock",
        is_eligible(rules).alias("is_eligible"),
    )
    ineligible = last_per_key(observations, ["link"], OBSERVATION_ORDER).filter(
        "is_eligible is not true"
    )
    pending_counts = (
        videos.filter("not is_uploaded")
        .groupBy(*CATALOG_KEY)
        .agg(count("*").alias("waiting"))
    )
    stale_products = lookup(
        products.select("product_row", *CATALOG_KEY), ineligible, ["link"], "inner"
    )
    return lookup(stale_products, pending_counts, CATALOG_KEY).selectExpr(
        "product_row",
        *CATALOG_KEY,
        "offer_id",
        "fetched_at as seen_at",
        "stock as stock_now",
        "zeroifnull(waiting) as waiting_videos",
    )

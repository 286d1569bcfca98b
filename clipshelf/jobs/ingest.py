"""Jobs that transform the offer logs into analytics tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clipshelf.operators.lineage import cached
from clipshelf.plans import history, offers, pages
from clipshelf.schemas import INGESTED_OFFERS, PAGE_KEY, REJECTED_OFFERS
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.landing import read_landing
from clipshelf.sources.workspace import Workspace


def ingest_offer_pages(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Load the JSON responses in the landing folder ``inputs`` into the flat table ``ingested_offers``.

    Previously loaded pages are skipped. A page that follows a gap in the page sequence is loaded once the
    missing pages arrive. Rejected pages go to ``quarantined_pages``. Returns the full table.
    """
    data = Workspace(spark, inputs, store)
    raw_pages, corrupt_records = read_landing(spark, inputs)
    table = data.table(INGESTED_OFFERS)
    loaded_keys = table.read().filter("list_pos = 0").select(*PAGE_KEY)
    new_pages = pages.classify_pages(raw_pages).join(
        loaded_keys, list(PAGE_KEY), "anti"
    )
    with cached(pages.decode_pages(raw_pages, new_pages)) as decoded_pages:
        corrupt_records = corrupt_records.withColumn("reason", lit("unreadable_line"))
        data.save(
            "quarantined_pages",
            pages.get_rejected_pages(decoded_pages).unionByName(corrupt_records),
        )
        table.upsert(pages.flatten_offers(pages.explode_offers(decoded_pages)))
    return table.read()


def rejection_reasons(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return ``rejected_offers``, listing every eligibility rule that each offer failed.

    Also writes ``rejection_counts``, aggregated by keyword and reason.
    """
    data = Workspace(spark, inputs, store, settings)
    table = data.table(REJECTED_OFFERS)
    table.replace(
        offers.filter_rejected(
            offers.parse_offers(data.read("offers")), settings.eligibility
        ).distinct()
    )
    rejections = table.read()
    data.save("rejection_counts", offers.count_rejection_reasons(rejections))
    return rejections


def offer_history(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Write and return ``offer_history``, the version history of each item's price and commission rates."""
    data = Workspace(spark, inputs, store)
    return data.save(
        "offer_history",
        history.build_price_versions(offers.parse_offers(data.read("offers"))),
    ).read()

"""Streaming jobs that monitor offers and offer pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from clipshelf.functions.dates import utc_day
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached
from clipshelf.operators.picks import last_per_key
from clipshelf.operators.sightings import deduplicate_stream
from clipshelf.plans import pages
from clipshelf.plans.offers import (
    OBSERVATION_ORDER,
    build_failure_conditions,
    is_eligible,
    parse_offers,
)
from clipshelf.schemas import (
    DAILY_REJECTIONS,
    LATEST_OFFERS,
    OFFER_METRICS_SCHEMA,
    PAGE_KEY,
    SEARCH_PROGRESS,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.journal import collect_partition_values
from clipshelf.sources.workspace import Workspace
from clipshelf.streaming.runner import read_log_stream, run_stream

# Consecutive runs share a journal partition. The modulo caps the partition count when run ids are sparse.
_RUN_PARTITION_EXPR = "pmod(shiftright(run_id, 12), 16384) as part"

# Maps each rejection reason to its count column.
_REASON_COLUMNS = {
    "unparseable": "unparseable",
    "rate": "low_rate",
    "rating": "low_rating",
    "sales": "low_sales",
    "stock": "low_stock",
}


def stream_latest_offers(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and return ``latest_offers``: each item's current price, rate, stock and first/last seen times.

    State is one row per item. A late observation can update ``first_seen`` but never overwrites newer values.
    """
    workspace = Workspace(spark, inputs, store, settings)
    observations_df = parse_offers(
        read_log_stream(workspace, "offers", OFFER_METRICS_SCHEMA)
    ).filter("item_id is not null")
    observations_df = observations_df.select(
        "item_id", *OBSERVATION_ORDER, "raw_price", "seller_rate", "stock"
    )
    latest_df = last_per_key(
        observations_df, ["item_id"], OBSERVATION_ORDER, first_seen=F.min("fetched_at")
    )
    table = workspace.table(LATEST_OFFERS)
    run_stream(
        workspace,
        "latest_offers",
        latest_df.withColumnRenamed("fetched_at", "last_seen"),
        table.upsert,
        "update",
    )
    return table.read()


def stream_daily_rejections(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and return ``daily_rejections``: counts of offers failing each rule, per account and UTC day.

    Duplicates are dropped however late they arrive, using one state bitmap per range of offer ids.
    """
    workspace = Workspace(spark, inputs, store, settings)
    conditions = {
        _REASON_COLUMNS[reason]: condition
        for reason, condition in build_failure_conditions(settings.eligibility).items()
    }
    conditions["eligible"] = is_eligible(settings.eligibility)
    flagged_df = parse_offers(
        read_log_stream(workspace, "offers", OFFER_METRICS_SCHEMA)
    ).select(
        "offer_id",
        "account",
        utc_day("fetched_at").alias("day"),
        *(
            condition.eqNullSafe(True).alias(name)
            for name, condition in conditions.items()
        ),
    )
    counts_df = (
        deduplicate_stream(flagged_df, "offer_id")
        .groupBy("account", "day")
        .agg(
            count("*").alias("offers"),
            *(count_if(name).alias(name) for name in conditions),
        )
    )
    table = workspace.table(DAILY_REJECTIONS)
    run_stream(
        workspace, "daily_rejections_by_range", counts_df, table.upsert, "update"
    )
    return table.read()


def stream_page_acceptance(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain and return ``search_progress``: the progress of each keyword search as pages arrive out of order.

    The ``seen_pages`` journal records each page without its body. Only searches affected by a batch are
    re-read and re-evaluated, so a late page unblocks the subsequent pages that were waiting for it.
    """
    workspace = Workspace(spark, inputs, store, settings)
    journal = workspace.journal("seen_pages")
    progress_table = workspace.table(SEARCH_PROGRESS)

    def process_batch(batch_df: DataFrame) -> None:
        with cached(
            pages.summarize_pages(batch_df).selectExpr(
                *PAGE_KEY, "offers", _RUN_PARTITION_EXPR
            )
        ) as summaries_df:
            journal.append(summaries_df)
            search_keys_df = summaries_df.select(*pages.SEARCH_KEY).distinct()
            seen_pages_df = journal.read(collect_partition_values(summaries_df))
            progress_table.upsert(
                pages.search_progress(
                    lookup(seen_pages_df, search_keys_df, pages.SEARCH_KEY, "semi")
                )
            )

    run_stream(
        workspace,
        "page_acceptance",
        read_log_stream(workspace, "offer_pages"),
        process_batch,
    )
    return progress_table.read()

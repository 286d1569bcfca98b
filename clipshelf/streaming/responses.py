"""Streaming ingestion of raw responses from the fetcher's landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached, written
from clipshelf.operators.picks import first_per_key, deduplicate_sparse
from clipshelf.operators.pruning import build_range_filter
from clipshelf.plans import catalog, frontiers, pages
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.schemas import (
    PAGE_KEY,
    PRODUCT_DETAIL_COLUMNS,
    PRODUCTS,
    QUARANTINED_PAGES,
    REJECTED_LISTINGS,
    SEARCH_FRONTIERS,
    UNREADABLE_LINES,
    WAITING_PAGES,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.landing import split_readable, read_landing_stream
from clipshelf.sources.store import StoredTable
from clipshelf.sources.workspace import Workspace
from clipshelf.streaming.collect import FirstArrivalMerger
from clipshelf.streaming.runner import account_target, run_stream


def _with_runs(statuses_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Join pages to their runs. Mark accepted pages with no run as ``unknown_run`` so they can be redelivered."""
    status = expr("if(status = 'accepted' and account is null, 'unknown_run', status)")
    return lookup(
        statuses_df, catalog.select_run_arguments(runs_df), ["run_id"]
    ).withColumn("status", status)


def _process_page_batch(
    workspace: Workspace, products_table: StoredTable, incoming_df: DataFrame
) -> None:
    """Process one micro-batch of pages.

    Write order matters: page outputs first, then the search frontiers, then the waiting pages. This makes the batch
    safe to replay after a failure at any point, as no page is marked done or removed before its offers are stored.
    """
    run_filter = build_range_filter(incoming_df, "run_id")
    frontiers_table = workspace.table(SEARCH_FRONTIERS)
    waiting_table = workspace.table(WAITING_PAGES)
    search_keys_df = incoming_df.select(*pages.SEARCH_KEY).distinct()
    waiting_df = written(
        lookup(
            waiting_table.read(keys=run_filter),
            search_keys_df,
            pages.SEARCH_KEY,
            "semi",
        )
    )
    summaries_df = frontiers.with_frontiers(
        incoming_df, waiting_df, frontiers_table.read(keys=run_filter)
    )
    new_frontiers_df = written(frontiers.advance_frontiers(summaries_df))
    statuses_df = _with_runs(
        frontiers.get_status_changes(summaries_df, new_frontiers_df),
        workspace.read("collect_runs").filter(run_filter),
    )

    # Every query on a cached DataFrame still carries its upstream plan, so truncate the lineage before caching.
    with (
        cached(
            pages.decode_pages(
                waiting_df.unionByName(incoming_df), written(statuses_df)
            )
        ) as decoded_df,
        cached(
            catalog.parse_run_offers(decoded_df, workspace.settings.eligibility)
        ) as offers_df,
    ):
        eligible_df = catalog.select_kept_products(
            offers_df.filter("not (headed and has_kept)")
        )
        first_products_df = first_per_key(
            eligible_df.withColumn("origin", struct(*pages.OFFER_POSITION)),
            CATALOG_KEY,
            ["origin"],
        )
        rejected_pages_df = pages.get_rejected_pages(
            decoded_df.filter("status not in ('waiting', 'done')")
        )
        run_concurrently(
            workspace.spark,
            lambda: FirstArrivalMerger(products_table, CATALOG_KEY, "origin").merge(
                first_products_df
            ),
            lambda: workspace.table(REJECTED_LISTINGS).upsert(
                offers_df.filter("size(reasons) > 0")
            ),
            lambda: workspace.table(QUARANTINED_PAGES).upsert(rejected_pages_df),
        )
        frontiers_table.upsert(
            frontiers.with_has_kept(
                new_frontiers_df, offers_df.filter("size(reasons) = 0")
            )
        )
        tombstones_df = decoded_df.filter("was_waiting").selectExpr(
            *PAGE_KEY, "true as removed"
        )
        waiting_table.upsert(
            decoded_df.filter("status = 'waiting'").unionByName(
                tombstones_df, allowMissingColumns=True
            )
        )


def stream_collect_responses(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    landing: str,
    checkpoint: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the catalogs from the JSON responses in the ``landing`` directory and return the catalogs.

    Files may arrive out of order or more than once; the final catalogs match those from ``collect_products``. A page
    that follows a missing page stays in ``waiting_pages`` until the gap is filled, with no timeout. A late-arriving
    offer replaces the stored offer for its link if it sorts earlier. Rows not added by this stream are never updated.
    ``is_new`` rows include the run, search, page and position of their offer.

    Permanently rejected pages are written to ``quarantined_pages``, lines that identify no page to
    ``unreadable_lines``, and ineligible offers to ``rejected_listings``. Processed files are tracked in
    ``checkpoint``, which defaults to a directory in the store.
    """
    workspace = Workspace(spark, inputs, store, settings)

    def process_batch(batch_df: DataFrame) -> None:
        # Materialize the batch and re-read it in the caller's session so it is parsed only once and AQE applies.
        incoming_df, unreadable_df = split_readable(written(batch_df, spark))
        if not unreadable_df.isEmpty():
            workspace.table(UNREADABLE_LINES).upsert(
                unreadable_df.selectExpr("sha2(body, 256) as digest", "body").distinct()
            )
        _process_page_batch(workspace, products_table, incoming_df)

    responses_df = read_landing_stream(spark, landing, settings.streams.files_per_batch)
    with account_target(workspace, PRODUCTS) as products_table:
        run_stream(
            workspace,
            "collect_responses",
            responses_df,
            process_batch,
            checkpoint=checkpoint,
        )
    return deduplicate_sparse(
        products_table.read(), CATALOG_KEY, PRODUCTS.key
    ).selectExpr(
        *CATALOG_KEY,
        *PRODUCT_DETAIL_COLUMNS,
        "is_uploaded",
        "origin is not null as is_new",
        "origin.*",
    )

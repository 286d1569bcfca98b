"""Collect jobs: load products from landed offer pages and their matching videos from saved search pages."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached, written
from clipshelf.operators.merge import (
    flag_duplicates,
    count_merge_rows,
    merge_keep_first,
)
from clipshelf.plans import catalog, offers, pages, runs, search
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.plans.outcomes import VIDEO_KEY
from clipshelf.schemas import (
    COLLECT_START,
    PRODUCT_DETAIL_COLUMNS,
    PRODUCTS,
    SKIPPED_SEARCHES,
    VIDEOS,
    Table,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.accounts import partition_by_account
from clipshelf.sources.workspace import Workspace

log = logging.getLogger(__name__)


def _insert_new_rows(
    data: Workspace,
    table: Table,
    incoming_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Insert the first incoming row for each new key, and return the table with an ``is_new`` flag.

    New rows get IDs above all existing ones, in ``order_by`` order within each account, reusing the sort that
    the write already requires. Existing rows are deduplicated by key. Once the store has a full snapshot of the
    table, the merge reads only its keys and writes only the changes.
    """
    target_table = data.table(table)
    (id_column,) = table.key
    existing_df = target_table.read()
    incoming_df = incoming_df.withColumn("is_uploaded", lit(False))
    with cached(
        merge_keep_first(
            existing_df.select(*keys, id_column), incoming_df, keys, id_column, order_by
        )
    ) as merged_df:
        max_id, new_count, duplicate_count = merged_df.selectExpr(
            "zeroifnull(max(last_row_id))",
            "count_if(is_new)",
            "count_if(stored_rows > 1)",
        ).first()
        flagged_df = (
            flag_duplicates(existing_df, merged_df, keys, id_column)
            if duplicate_count
            else existing_df.withColumn("is_repeat", lit(False))
        )

        def with_new_rows(base_df: DataFrame) -> DataFrame:
            combined_df = base_df.unionByName(
                merged_df.filter("is_new"), allowMissingColumns=True
            )
            new_id = monotonically_increasing_id() + (max_id + 1)
            return partition_by_account(
                combined_df, ["is_new", id_column, *order_by]
            ).withColumn(id_column, coalesce(id_column, new_id))

        def write_changes() -> None:
            if not target_table.has_snapshot():
                target_table.replace(with_new_rows(flagged_df.filter("not is_repeat")))
            elif new_count or duplicate_count:
                target_table.upsert(
                    with_new_rows(
                        flagged_df.filter("is_repeat").selectExpr(
                            id_column, "account", "true as removed"
                        )
                    )
                )

        run_concurrently(
            data.spark,
            write_changes,
            lambda: data.save(
                f"{table.name}_merge_counts", count_merge_rows(merged_df, "account")
            ),
        )
    log.info(
        "%s: added %d rows, cleaned up %d repeated keys",
        table.name,
        new_count,
        duplicate_count,
    )
    return target_table.read().withColumn("is_new", col(id_column) > max_id)


def _filter_products(data: Workspace) -> DataFrame:
    """Parse each page and validate each offer once, save rejected pages and offers, and return the eligible products."""
    rules = data.settings.eligibility
    with (
        cached(
            catalog.join_pages_to_runs(*data.read_all("offer_pages", "collect_runs"))
        ) as pages_df,
        cached(catalog.parse_run_offers(pages_df, rules)) as offers_df,
    ):
        rejected_df = offers_df.filter("size(reasons) > 0").select(
            *pages.OFFER_POSITION, *offers.REJECTION_COLUMNS
        )
        *_, eligible_table = run_concurrently(
            data.spark,
            lambda: data.save("quarantined_pages", pages.get_rejected_pages(pages_df)),
            lambda: data.save("rejected_listings", rejected_df),
            lambda: data.save("kept_listings", catalog.select_kept_products(offers_df)),
        )
    return eligible_table.read()


def _add_products(data: Workspace, eligible_df: DataFrame) -> DataFrame:
    return data.retrying(
        lambda: _insert_new_rows(
            data, PRODUCTS, eligible_df, CATALOG_KEY, pages.OFFER_POSITION
        )
    )


def _add_videos(data: Workspace, phrase_owners_df: DataFrame) -> DataFrame:
    search_pages_df = data.read("search_pages")
    results_df = search.parse_search_results(search_pages_df, data.settings.sites)
    with cached(
        search.match_results(results_df, phrase_owners_df, search_pages_df)
    ) as matched_df:
        data.table(SKIPPED_SEARCHES).replace(matched_df.filter("reason is not null"))
        incoming_df = search.build_video_rows(
            search.keep_latest_results(matched_df)
        ).drop("request_id")
        return data.retrying(
            lambda: _insert_new_rows(
                data, VIDEOS, incoming_df, VIDEO_KEY, ["first_request", "link_pos"]
            )
        )


def collect_products(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add eligible offers from the landed pages to the catalogs, and return the catalogs.

    If an account already has a link, its existing row is left unchanged. In addition to ``products``, writes
    ``quarantined_pages``, ``rejected_listings``, ``kept_listings`` and ``products_merge_counts``.
    """
    data = Workspace(spark, inputs, store, settings)
    products_df = _add_products(data, _filter_products(data))
    return products_df.select(
        *CATALOG_KEY, *PRODUCT_DETAIL_COLUMNS, "is_uploaded", "is_new"
    )


def collect_videos(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add videos from the saved search pages to the video lists, and return the lists.

    Each video is matched to the first product in the account's catalog with the same search phrase. In addition
    to ``videos``, writes ``skipped_searches`` and ``videos_merge_counts``.
    """
    data = Workspace(spark, inputs, store, settings)
    videos_df = _add_videos(data, search.find_phrase_owners(data.read("products")))
    return videos_df.select(
        *VIDEO_KEY, "search_phrase", "link", "is_uploaded", "is_new"
    )


def collect_end_to_end(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Collect products and then videos, and return the new videos joined to their products.

    Each video is matched to the first eligible product with the same search phrase in the same run. The catalogs
    are committed before any search page is read, so a failed search or an interruption cannot lose products.
    ``product_is_new`` is true if this job added the product, including in an earlier, interrupted attempt.
    """
    data = Workspace(spark, inputs, store, settings)
    checkpoint_table = data.table(COLLECT_START)
    if checkpoint_table.read().isEmpty():
        checkpoint_table.replace(
            data.read("products").selectExpr(
                "zeroifnull(max(product_row)) as last_product_row"
            )
        )
    is_new = col("product_row") > checkpoint_table.read().first().last_product_row

    eligible_df = _filter_products(data)
    products_df = _add_products(data, eligible_df).select(
        *CATALOG_KEY, "title", "est_commission", is_new.alias("product_is_new")
    )
    videos_df = _add_videos(
        data,
        search.find_phrase_owners(
            eligible_df, search.RUN_PHRASE_KEY, pages.OFFER_POSITION[1:]
        ),
    )
    checkpoint_table.replace(checkpoint_table.read().limit(0))

    new_videos_df = videos_df.filter("is_new").select(
        *VIDEO_KEY, "run_id", "search_phrase", "link"
    )
    return lookup(new_videos_df, products_df, CATALOG_KEY, nulls_match=True)


def collect_run_report(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile each collect run: offers received and kept, video searches expected and made, and videos found.

    Phrases whose searches failed or were never run are written to ``pending_video_searches``.
    """
    data = Workspace(spark, inputs, store, settings)
    offer_logs = data.read_all("offers", "offer_pages")
    runs_df = written(runs.with_landing_type(data.read("collect_runs"), *offer_logs))
    received_offers_df = written(
        runs.get_received_offers(runs_df, *offer_logs, settings.eligibility)
    )
    results_df = search.parse_search_results(data.read("search_pages"), settings.sites)
    search_outcomes_df = written(
        search.with_search_outcomes(
            runs.count_kept_phrases(received_offers_df), results_df
        )
    )
    data.save(
        "pending_video_searches",
        search.find_unanswered_searches(search_outcomes_df, settings.sites),
    )
    return runs.reconcile_runs(runs_df, received_offers_df, search_outcomes_df)

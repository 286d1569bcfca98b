"""Streaming ingestion of products and videos. The stored tables are the only state."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, lit

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached, written
from clipshelf.operators.ordered import with_increasing_id
from clipshelf.operators.picks import first_per_key
from clipshelf.operators.pruning import build_range_filter
from clipshelf.plans import offers, search
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.plans.outcomes import VIDEO_KEY
from clipshelf.schemas import (
    PRODUCT_DETAIL_COLUMNS,
    PRODUCTS,
    REJECTED_OFFERS,
    SKIPPED_SEARCHES,
    VIDEOS,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.store import StoredTable
from clipshelf.sources.workspace import Workspace
from clipshelf.streaming.runner import account_target, read_log_stream, run_stream


@dataclass
class FirstArrivalMerger:
    """Merges batches into a table, keeping the row with the lowest ``source`` value per key.

    A late-arriving row with a lower value updates the existing row, preserving its row id and ``is_uploaded``
    flag. Rows not marked ``streamed`` were written elsewhere and are never updated.
    """

    target: StoredTable
    keys: Sequence[str]
    source: str

    def merge(self, incoming_df: DataFrame) -> None:
        """Given a batch's first row per key, upsert the rows that are new or supersede a stored row."""
        (id_column,) = self.target.table.key
        incoming_df = written(incoming_df)
        # Materialize the existing rows so Spark knows their size and can avoid shuffling the batch if they are small.
        joined_df = lookup(
            incoming_df, written(self._held(incoming_df)), self.keys, nulls_match=True
        )
        changes_df = joined_df.filter(
            f"{id_column} is null or {self.source} < held_source"
        )
        numbered_df = with_increasing_id(
            changes_df, [self.source, *self.keys], "new_id", above=self.target.last_id()
        )
        column_updates = {
            id_column: coalesce(id_column, "new_id"),
            "is_uploaded": expr(f"if({id_column} is null, false, is_uploaded)"),
            "streamed": lit(True),
            "new_key": isnull(id_column),
        }
        self.target.upsert(numbered_df.withColumns(column_updates))

    def _held(self, incoming_df: DataFrame) -> DataFrame:
        """Return the first stored row per incoming key, with ``held_source`` and the target-only columns."""
        stored_df = self.target.matching(incoming_df)
        target_only_columns = [
            name for name in stored_df.columns if name not in incoming_df.columns
        ]
        existing_df = stored_df.selectExpr(
            *self.keys,
            *target_only_columns,
            f"if(streamed, {self.source}, null) as held_source",
        )
        return first_per_key(existing_df, self.keys, self.target.table.key)


def stream_collect_products(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the first eligible offer per link into the catalogs and return the added products.

    Offers that fail an eligibility rule are written to ``rejected_offers``.
    """
    workspace = Workspace(spark, inputs, store, settings)
    rejections_table = workspace.table(REJECTED_OFFERS)

    def process_batch(batch_df: DataFrame) -> None:
        parsed_df = offers.parse_offers(batch_df)
        rejections_table.upsert(
            offers.filter_rejected(parsed_df, settings.eligibility).distinct()
        )
        runs_df = workspace.read("collect_runs").filter(
            build_range_filter(batch_df, "run_id")
        )
        first_products_df = offers.build_first_products(
            parsed_df, runs_df, settings.eligibility
        )
        FirstArrivalMerger(products_table, CATALOG_KEY, "offer_id").merge(
            first_products_df
        )

    with account_target(workspace, PRODUCTS) as products_table:
        run_stream(
            workspace,
            "collect_products",
            read_log_stream(workspace, "offers"),
            process_batch,
        )
    return (
        products_table.read()
        .filter("streamed and origin is null")
        .select(*CATALOG_KEY, "offer_id", *PRODUCT_DETAIL_COLUMNS)
    )


def stream_collect_videos(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream videos from search pages into the video lists and return the added videos.

    Each video is attributed to its first search. Search phrases are looked up in the catalogs as of
    processing time. Unusable pages are written to ``skipped_searches``.
    """
    workspace = Workspace(spark, inputs, store, settings)
    skipped_table = workspace.table(SKIPPED_SEARCHES)

    def process_batch(batch_df: DataFrame) -> None:
        owners_df = search.find_phrase_owners(
            workspace.table(PRODUCTS).read(accounts_of=batch_df)
        )
        with cached(
            search.match_results(
                search.parse_search_results(batch_df, settings.sites),
                owners_df,
                batch_df,
            )
        ) as matched_df:
            skipped_table.upsert(matched_df.filter("reason is not null"))
            first_videos_df = first_per_key(
                search.build_video_rows(matched_df), VIDEO_KEY, ["request_id"]
            )
            FirstArrivalMerger(videos_table, VIDEO_KEY, "request_id").merge(
                first_videos_df
            )

    with account_target(workspace, VIDEOS) as videos_table:
        run_stream(
            workspace,
            "collect_videos",
            read_log_stream(workspace, "search_pages"),
            process_batch,
        )
    return (
        videos_table.read()
        .filter("streamed")
        .select(*VIDEO_KEY, "request_id", "search_phrase", "link")
    )

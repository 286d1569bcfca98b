"""Incremental collection: each call ingests the runs missing from the ledger and reads little other data."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, zeroifnull

from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached, written
from clipshelf.operators.ordered import running_totals_by_id
from clipshelf.operators.picks import first_per_key
from clipshelf.operators.pruning import build_range_filter
from clipshelf.operators.skew import salted_lookup
from clipshelf.plans import catalog, pages, search
from clipshelf.schemas import (
    COLLECT_LEDGER,
    LOG_KEYS,
    PRODUCTS,
    QUARANTINED_PAGES,
    REJECTED_LISTINGS,
    SKIPPED_SEARCHES,
    VIDEOS,
    Table,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.workspace import Workspace

_COUNT_COLUMNS = ("kept_offers", "found_videos", "products_added", "videos_added")


def _started_before(cutoff: str | None) -> Column:
    if cutoff is None:
        return lit(True)
    parsed = datetime.fromisoformat(cutoff)
    return col("started_at") < parsed.replace(tzinfo=parsed.tzinfo or UTC)


def _filter_offers(
    data: Workspace, offer_pages: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the eligible products of the given runs, and upsert their quarantined pages and rejected offers."""
    with (
        cached(catalog.join_pages_to_runs(offer_pages, runs)) as decoded_pages,
        cached(
            catalog.parse_run_offers(decoded_pages, data.settings.eligibility)
        ) as validated_offers,
    ):
        *_, eligible_products = run_concurrently(
            data.spark,
            lambda: data.table(QUARANTINED_PAGES).upsert(
                pages.get_rejected_pages(decoded_pages)
            ),
            lambda: data.table(REJECTED_LISTINGS).upsert(
                validated_offers.filter("size(reasons) > 0")
            ),
            lambda: written(catalog.select_kept_products(validated_offers)),
        )
    return eligible_products


def _append_new_rows(
    data: Workspace,
    table: Table,
    arriving: DataFrame,
    arrival: Sequence[str],
    is_first_call: bool,
) -> DataFrame:
    """Append the first row of each key that is new to its account; return the ``run_id`` of each key's stored row.

    Rows stored by an interrupted call already have a ``run_id``, so they count toward that run and are not duplicated.
    The first call also loads the existing table into the store, deduplicated to the first row per account and key.
    Both happen in one write, since every write creates a file per account.
    """
    target = data.table(table)
    keys = ["account", table.search_key]
    deduplicated = written(first_per_key(arriving, keys, arrival))
    if is_first_call:
        initial_rows = written(first_per_key(target.read(), keys, table.key))
        matched_rows = lookup(
            initial_rows, deduplicated.select(*keys), keys, "semi", nulls_match=True
        )
    else:
        matched_rows = target.matching(deduplicated)
    existing_keys = written(matched_rows.select(*keys, "run_id"))
    new_rows = lookup(
        deduplicated, existing_keys.drop("run_id"), keys, "anti", nulls_match=True
    )
    inserts = new_rows.withColumn("is_uploaded", lit(False))
    if is_first_call:
        target.replace(
            initial_rows.unionByName(
                target.with_new_ids(inserts, *arrival), allowMissingColumns=True
            )
        )
    else:
        target.append(inserts, *arrival)
    return new_rows.select("run_id").union(existing_keys.select("run_id"))


def _find_videos(
    data: Workspace, search_pages: DataFrame, eligible_products: DataFrame
) -> DataFrame:
    phrase_owners = search.find_phrase_owners(
        eligible_products, search.RUN_PHRASE_KEY, pages.OFFER_POSITION[1:]
    )
    results = search.parse_search_results(search_pages, data.settings.sites)
    matched = written(search.match_results(results, phrase_owners, search_pages))
    data.table(SKIPPED_SEARCHES).upsert(matched.filter("reason is not null"))
    return search.build_video_rows(search.keep_latest_results(matched)).drop(
        "request_id"
    )


def _count_by_key(key: str, **tables: DataFrame) -> DataFrame:
    """Count each table's rows per key, with one count column named after each table."""
    tagged = reduce(
        DataFrame.union,
        (df.select(key, lit(name).alias("table")) for name, df in tables.items()),
    )
    return tagged.groupBy(key).agg(
        *(count_if(col("table") == name).alias(name) for name in tables)
    )


def _build_ledger_rows(
    data: Workspace, runs: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each run with its counts and its account's row totals, excluding rows added by later runs."""
    products, videos = (
        data.table(table).read(accounts_of=runs) for table in (PRODUCTS, VIDEOS)
    )
    account_counts = _count_by_key("account", products=products, videos=videos)
    run_counts = written(
        runs.selectExpr("run_id", "account", "~run_id as countdown").join(
            counts, "run_id", "left"
        )
    )
    totals = running_totals_by_id(
        run_counts.fillna(0, list(_COUNT_COLUMNS)),
        ["account"],
        "countdown",
        _COUNT_COLUMNS[2:],
    )
    return lookup(totals, account_counts, ["account"]).withColumns(
        {
            "catalog_rows": expr("zeroifnull(products) - products_added_before"),
            "video_rows": expr("zeroifnull(videos) - videos_added_before"),
        }
    )


def _collect_due_runs(data: Workspace, is_due: Column, call_no: int = 1) -> None:
    """Collect the due runs missing from the ledger, under the next call number or ``call_no``, whichever is higher."""
    ledger = data.table(COLLECT_LEDGER)
    collected_runs = ledger.read()
    runs = written(
        data.read("collect_runs").filter(is_due).join(collected_runs, "run_id", "anti")
    )
    if runs.isEmpty():
        return
    last_call_no = collected_runs.agg(zeroifnull(F.max("call_no"))).first()[0]
    append_new = partial(_append_new_rows, data, is_first_call=not last_call_no)

    run_id_filter = build_range_filter(runs, "run_id")
    offer_pages, search_pages = (
        salted_lookup(
            data.read(log).filter(run_id_filter),
            runs.select("run_id"),
            ["run_id"],
            LOG_KEYS[log],
            "semi",
        )
        for log in ("offer_pages", "search_pages")
    )
    eligible_products = _filter_offers(data, offer_pages, runs)
    products_added, found_videos = run_concurrently(
        data.spark,
        lambda: append_new(PRODUCTS, eligible_products, pages.OFFER_POSITION),
        lambda: _find_videos(data, search_pages, eligible_products),
    )
    counts = _count_by_key(
        "run_id",
        kept_offers=eligible_products,
        found_videos=found_videos.select("run_id", "video_url").distinct(),
        products_added=products_added,
        videos_added=append_new(
            VIDEOS, found_videos, ["run_id", "first_request", "link_pos"]
        ),
    )
    ledger.upsert(
        _build_ledger_rows(data, runs, counts).withColumn(
            "call_no", lit(max(call_no, last_call_no + 1))
        )
    )


def collect_new_runs(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    before: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the products and videos of uncollected runs, and return the ledger of all collected runs.

    ``before`` is an optional cutoff such as ``2024-04-29T06:00``, in UTC unless it has an offset. Runs that started at
    or after it are left for a later call. Each run is processed once, using the pages that have landed by then. Rows
    are appended in run id order and stored rows never change, except that the first call deduplicates links and URLs.
    Only the new runs' pages are parsed, and only their accounts' partitions are written.

    ``collect_ledger`` records, per run, the call that processed it, the number of offers kept and videos found, how
    many of those were new, and the account's resulting row counts. It is written last, so an interrupted call is safe
    to rerun. Conflicts with a concurrent writer are retried automatically. Invalid records are upserted into
    ``quarantined_pages``, ``rejected_listings`` and ``skipped_searches``.
    """
    data = Workspace(spark, inputs, store, settings)
    data.retrying(partial(_collect_due_runs, data, _started_before(before)))
    return data.read(COLLECT_LEDGER.name)


def collect_in_steps(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    cutoffs: str = "2024-04-29,2024-05-20",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill in batches: one ``collect_new_runs`` step for each of the ``cutoffs`` and one for the remaining runs.

    Each step is committed separately, which limits the work lost to an interruption. An empty step still consumes
    its call number. Returns the ledger.
    """
    data = Workspace(spark, inputs, store, settings)
    step_filters = [
        _started_before(cutoff) for cutoff in (*filter(None, cutoffs.split(",")), None)
    ]
    for call_no, is_due in enumerate(step_filters, 1):
        data.retrying(partial(_collect_due_runs, data, is_due, call_no))
    return data.read(COLLECT_LEDGER.name)

"""Maintenance jobs for the stored catalogs and video lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit

from clipshelf.operators.concurrency import run_concurrently
from clipshelf.operators.joins import flag_matches
from clipshelf.operators.lineage import cached, written
from clipshelf.plans import audits, catalog, related, videos
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.plans.offers import OFFER_TERM_COLUMNS, parse_offers
from clipshelf.schemas import (
    PRODUCT_DETAIL_COLUMNS,
    PRODUCTS,
    STORED_TABLES,
    UNIDENTIFIED_VIDEOS,
    VIDEOS,
)
from clipshelf.settings import DEFAULTS, Settings
from clipshelf.sources.workspace import Workspace


def catalog_rebuild(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the catalogs from the full history of parsed offers, overwrite the stored ones, and return them.

    Each product comes from the first eligible offer for its link, and that offer's id sets its catalog position.
    """
    data = Workspace(spark, inputs, store, settings)
    rebuilt = catalog.rebuild_catalogs(
        parse_offers(data.read("offers")),
        data.read("collect_runs"),
        settings.eligibility,
    )
    table = data.table(PRODUCTS)
    table.replace(
        rebuilt.selectExpr("*", "offer_id as product_row", "false as is_uploaded")
    )
    return table.read().select(
        *CATALOG_KEY, "offer_id", *PRODUCT_DETAIL_COLUMNS, "sightings"
    )


def catalog_refresh(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Update each stored product's stock, price and rates from its latest offer, and return the products.

    Collection never updates a product after it is first seen, so these values go stale without this job.
    """
    data = Workspace(spark, inputs, store)
    table = data.table(PRODUCTS)
    table.upsert(
        catalog.refresh_products(table.read(), parse_offers(data.read("offers")))
    )
    return table.read().select(
        "product_row", *CATALOG_KEY, *OFFER_TERM_COLUMNS, "source_offer_id"
    )


def attach_related_links(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Enrich the stored products with the links of their related items, and return the products.

    Unusable responses are written to ``failed_lookups``.
    """
    data = Workspace(spark, inputs, store, settings)
    responses = data.read("related_pages")
    table = data.table(PRODUCTS)
    run_concurrently(
        spark,
        lambda: data.save("failed_lookups", related.failed_lookups(responses)),
        lambda: table.upsert(
            related.get_related_updates(table.read(), responses, settings.sites)
        ),
    )
    return table.read().select("product_row", *CATALOG_KEY, "related", "related_count")


def catalog_validation(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Split the catalogs into ``sound_products`` and ``quarantined_products``, and return the validation errors.

    The catalogs themselves are not modified.
    """
    data = Workspace(spark, inputs, store)
    with cached(audits.with_problems(data.read("products"))) as validated:
        data.save(
            "sound_products", validated.filter("size(problems) = 0").drop("problems")
        )
        quarantined = data.save(
            "quarantined_products", validated.filter("size(problems) > 0")
        ).read()
    return quarantined.selectExpr(
        "product_row", "explode(problems) as problem", "account"
    )


def _find_largest_account(products: DataFrame) -> str | None:
    largest = (
        products.groupBy("account").count().orderBy(desc("count"), "account").first()
    )
    return largest.account if largest else None


def reset_uploaded(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    account: str | None = None,
) -> DataFrame:
    """Mark all products of one ``account`` as not uploaded, and return the catalogs with a ``changed`` flag.

    Only that account's rows are written, and the write is skipped if there is nothing to reset. In a dry run
    (no ``store``), ``account`` is optional and defaults to the one with the largest catalog.
    """
    if account is None and store is not None:
        raise ValueError("name the account whose products are to be reset")
    table = Workspace(spark, inputs, store).table(PRODUCTS)
    if account is None:
        account = _find_largest_account(table.read())
    account_rows = table.read(
        accounts_of=spark.range(1).select(lit(account).cast("string").alias("account"))
    )
    rows_to_reset = account_rows.filter(
        (col("account") == account) & expr("is_uploaded is not false")
    )
    if not rows_to_reset.isEmpty():
        table.upsert(rows_to_reset.withColumn("is_uploaded", lit(False)))
    updated_products = table.read().select("product_row", *CATALOG_KEY, "is_uploaded")
    return flag_matches(updated_products, rows_to_reset, ["product_row"], "changed")


def compact_video_list(
    spark: SparkSession, inputs: str, store: str | None = None
) -> DataFrame:
    """Deduplicate each video list by merging rows whose URLs refer to the same video, and return the lists.

    Rows whose URL has no media id are moved to ``unidentified_videos``.
    """
    data = Workspace(spark, inputs, store)
    table = data.table(VIDEOS)
    videos_with_ids = videos.with_media_id(table.read())
    data.table(UNIDENTIFIED_VIDEOS).upsert(videos_with_ids.filter("media_id is null"))
    compacted = written(videos.compact(videos_with_ids))
    table.replace(compacted)
    return compacted.select(
        "account",
        "media_id",
        "video_row",
        "video_url",
        "search_phrase",
        "link",
        "is_uploaded",
        "merged_rows",
    )


def compact_table(
    spark: SparkSession, inputs: str, store: str, *, table: str
) -> DataFrame:
    """Compact the changes to a stored ``table`` into a single snapshot for faster reads, and return the table."""
    if table not in STORED_TABLES:
        raise ValueError(
            f"{table!r} is none of the tables that take changes: {', '.join(STORED_TABLES)}"
        )
    stored_table = Workspace(spark, inputs, store).table(STORED_TABLES[table])
    stored_table.compact()
    return stored_table.read()

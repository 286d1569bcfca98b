"""Build product links and an item graph from the marketplace's related-item lists."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, count, expr, size, transform

from clipshelf.functions.urls import product_ids, product_link
from clipshelf.operators import graph
from clipshelf.operators.merge import get_updated_rows
from clipshelf.operators.picks import last_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.settings import Sites

# Failure reason for an invalid response; null if the response is valid.
_FAILURE_REASON_SQL = """case
    when data is null then 'no_answer'
    when data.items is null then 'no_list'
    when exists(data.items, item -> item.shopid is null or item.itemid is null) then 'broken_item'
end"""


def failed_lookups(related_pages: DataFrame) -> DataFrame:
    """Return invalid responses with their failure ``reason``."""
    responses = related_pages.selectExpr(
        "lookup_id",
        "shop_id",
        "item_id",
        "fetched_at",
        f"{_FAILURE_REASON_SQL} as reason",
    )
    return responses.filter("reason is not null").distinct()


def get_related_updates(
    products: DataFrame, related_pages: DataFrame, sites: Sites = Sites()
) -> DataFrame:
    """Return updates for stored products whose ``related`` links or ``related_count`` differ from the latest response.

    Links are comma-separated. A failed response still counts as the latest and yields no links.
    """
    item_key = ["shop_id", "product_id"]
    responses = related_pages.selectExpr(
        "shop_id",
        "item_id as product_id",
        "lookup_id",
        f"if({_FAILURE_REASON_SQL} is null, data.items, array()) as items",
    )
    links = transform(
        "items",
        lambda item: product_link(sites.product_url_prefix, item.shopid, item.itemid),
    )
    latest = last_per_key(responses, item_key, ["lookup_id"]).select(
        *item_key,
        array_join(links, ",").alias("related"),
        size("items").alias("related_count"),
    )
    return get_updated_rows(products, latest, item_key)


def find_pending_lookups(products: DataFrame, related_pages: DataFrame) -> DataFrame:
    """Return the distinct items across all catalogs that still need a related-item lookup.

    Shop and item IDs are parsed from the end of the product link. ``reason`` is ``not_asked`` or
    the failure reason of the latest response.
    """
    item_key = ["shop_id", "item_id"]
    catalog_items = (
        with_columns_once(products, {"ids": product_ids("link")})
        .filter("ids is not null")
        .groupBy(expr("ids[0] as shop_id"), expr("ids[1] as item_id"))
        .agg(count("*").alias("products"))
    )
    latest = last_per_key(
        related_pages.selectExpr(
            *item_key, "lookup_id", f"{_FAILURE_REASON_SQL} as fault"
        ),
        item_key,
        ["lookup_id"],
    )
    return (
        catalog_items.join(latest, item_key, "left")
        .selectExpr(
            *item_key, "products", "if(lookup_id is null, 'not_asked', fault) as reason"
        )
        .filter("reason is not null")
    )


def build_item_edges(related_pages: DataFrame) -> DataFrame:
    """Build distinct edges from each item to its related items across all responses, excluding self-loops."""
    edges = related_pages.selectExpr(
        "item_id as source", "explode(data.items.itemid) as target"
    )
    return edges.filter("source != target").distinct()


def find_item_families(related_pages: DataFrame) -> DataFrame:
    """Assign each item to a family: its connected component in the item graph, ignoring edge direction."""
    return graph.connected_components(build_item_edges(related_pages)).toDF(
        "item_id", "family_id", "family_size"
    )


def compute_centrality(related_pages: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each item's PageRank: the probability that a shopper following related-item links is viewing it."""
    return graph.page_rank(
        build_item_edges(related_pages), iterations
    ).withColumnRenamed("node", "item_id")


def find_undiscovered_items(related_pages: DataFrame, products: DataFrame) -> DataFrame:
    """Find reachable items that are not in any catalog, with the hop count from the nearest catalog product."""
    catalog_nodes = products.filter("product_id is not null").selectExpr(
        "product_id as node"
    )
    return graph.find_nearest_origins(
        build_item_edges(related_pages), catalog_nodes
    ).toDF("item_id", "hops", "origin_id")

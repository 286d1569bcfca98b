"""Data quality checks for stored catalogs, which may be edited manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    count,
    expr,
    isnull,
    struct,
    when,
)

from clipshelf.functions.numbers import commission, is_finite
from clipshelf.functions.text import tokenize_title
from clipshelf.functions.urls import path_shop_id, product_tail
from clipshelf.operators.joins import lookup
from clipshelf.operators.picks import first_per_key, top_n_per_key
from clipshelf.plans.catalog import CATALOG_KEY

_COMMISSION_TOLERANCE = 0.01


def with_problems(products: DataFrame) -> DataFrame:
    """Add ``problems``, an array of the product's issues that would make a publish run fail or use bad data."""
    duplicate_links = (
        products.groupBy(*CATALOG_KEY)
        .agg(F.min("product_row").alias("first_row"), count("*").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    deviation = F.abs(
        col("est_commission") - commission(col("seller_rate"), col("price"))
    )
    checks = {
        "no_link": expr("link is null or link = ''"),
        "repeated_link": expr("product_row > first_row"),
        "blank_title": expr("title is null or trim(title) = ''"),
        "no_shop": isnull("shop_id"),
        "bad_rates": expr(
            "(total_rate = try_add(seller_rate, default_rate)) is not true"
        ),
        "bad_commission": ~(deviation <= _COMMISSION_TOLERANCE).eqNullSafe(True),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    joined = lookup(products, duplicate_links, CATALOG_KEY, nulls_match=True)
    return joined.withColumn("problems", problems).drop("first_row")


def audit_link_ids(products: DataFrame) -> DataFrame:
    """Parse the ids from both ends of each product's link and check them against its id columns.

    Bundles parse the shop id from the start of the URL path, while favorites parse the shop and item ids
    from the end, so an unusual URL format can resolve to different shops in the two steps.
    """
    return products.withColumns(
        {"path_shop_id": path_shop_id("link"), "tail": product_tail("link")}
    ).selectExpr(
        "product_row",
        "link",
        "path_shop_id",
        "tail[0] as tail_shop",
        "tail[1] as tail_product",
        "(path_shop_id = shop_id and tail = array(string(shop_id), string(product_id))) is true as agrees",
    )


def find_phrase_conflicts(products: DataFrame) -> DataFrame:
    """Find products that get no videos because the account's first product with the same search phrase gets them."""
    phrase_key = ["account", "search_phrase"]
    df = products.selectExpr(
        "product_row", *phrase_key, "link", "nanvl(est_commission, null) as commission"
    )
    owners = first_per_key(df, phrase_key, ["product_row"]).toDF(
        *phrase_key, "owner_row", "owner_link", "owner_pays"
    )
    return (
        lookup(df, owners, phrase_key, "inner")
        .filter("not link <=> owner_link")
        .withColumn("pays_more", expr("(commission > owner_pays) is true"))
        .drop("commission", "owner_pays")
    )


def find_better_paying_duplicates(products: DataFrame) -> DataFrame:
    """Find products that another shop lists under the same title at a higher commission, with the best such listing.

    The match is the best listing from the title's top shop or, for that shop's own products, from the
    second-ranked shop. Two listings per title are therefore enough, which avoids a pairwise self-join.
    """
    commission_desc = [-col("est_commission"), "product_row"]
    listings = products.filter(
        is_finite("est_commission") & expr("shop_id is not null and trim(title) != ''")
    ).select(
        "product_row",
        *CATALOG_KEY,
        "est_commission",
        "shop_id",
        array_join(tokenize_title("title"), " ").alias("wording"),
    )
    best_per_shop = first_per_key(
        listings.drop("account"), ["wording", "shop_id"], commission_desc
    )
    top_two_per_title = (
        top_n_per_key(best_per_shop, ["wording"], commission_desc, 2, "place")
        .withColumn(
            "listing",
            struct("place", "shop_id", "product_row", "link", "est_commission"),
        )
        .groupBy("wording")
        .agg(F.min("listing").alias("leader"), F.max("listing").alias("runner_up"))
        .filter("runner_up.place = 2")
    )
    return (
        lookup(listings, top_two_per_title, ["wording"], "inner")
        .withColumn("twin", expr("if(leader.shop_id = shop_id, runner_up, leader)"))
        .filter("twin.est_commission > est_commission")
        .selectExpr(
            "product_row",
            *CATALOG_KEY,
            "est_commission",
            "twin.product_row as twin_row",
            "twin.link as twin_link",
            "twin.est_commission as twin_commission",
        )
    )

"""Offer eligibility, rejection reasons, and conversion of eligible offers to catalog rows.

Functions that take ``parsed_offers`` expect the output of ``parse_offers``. Offers are deduplicated
only where duplicates would affect the result, after filtering and column pruning.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_or,
    col,
    count_distinct,
    expr,
    when,
)

from clipshelf.functions import text
from clipshelf.functions.numbers import commission, digits, first_decimal, unit_price
from clipshelf.operators.joins import lookup
from clipshelf.operators.ordered import number_rows_by_id
from clipshelf.operators.picks import first_per_key, top_n_per_key
from clipshelf.operators.projection import with_columns_once
from clipshelf.schemas import ITEM_CARD, PRODUCT_DETAIL_COLUMNS
from clipshelf.settings import DEFAULT_OFFER_LIMIT, PRICE_SCALE, Eligibility

# Sort key that orders an item's observations chronologically.
OBSERVATION_ORDER = ("fetched_at", "offer_id")

# Product columns that can change between observations.
OFFER_TERM_COLUMNS = (
    "stock",
    "seller_rate",
    "default_rate",
    "total_rate",
    "price",
    "est_commission",
)

# Columns recorded for a rejected offer, in addition to its position in the log.
REJECTION_COLUMNS = ("account", "keyword", "name", "reasons")

_RUN_KEYWORD_KEY = ("run_id", "keyword")
_WORD_BITS = 63


def unnest_offers(offers: DataFrame) -> DataFrame:
    """Flatten each offer's item card struct into top-level columns."""
    return offers.select("*", f"{ITEM_CARD}.*").drop(ITEM_CARD)


def parse_offers(offers: DataFrame) -> DataFrame:
    """Unnest offers and parse their numeric fields.

    Adds ``seller_rate``, ``default_rate``, ``total_rate``, ``raw_price`` and ``est_commission``, and
    converts ``price`` to currency units.
    """
    numeric_columns = {
        "seller_rate": digits("seller_commission_rate"),
        "default_rate": digits("default_commission_rate"),
        "raw_price": digits("price"),
    }
    price = unit_price(col("raw_price"))
    derived_columns = {
        "total_rate": expr("seller_rate + default_rate"),
        "price": price,
        "est_commission": commission(col("seller_rate"), price),
    }
    return with_columns_once(unnest_offers(offers), numeric_columns).withColumns(
        derived_columns
    )


def _build_rule_conditions(rules: Eligibility) -> dict[str, str]:
    """Return each rule's SQL predicate, cheapest to evaluate first. A predicate is null if its input is missing."""
    is_cheap = f"raw_price < {rules.costly_from_price * PRICE_SCALE}"
    return {
        "rating": f"shop_rating >= double({rules.min_rating}) and not isnan(shop_rating)",
        "sales": f"historical_sold >= {rules.min_sold}",
        "rate": f"total_rate >= {rules.min_total_rate}",
        "stock": f"stock >= if({is_cheap}, {rules.min_stock_cheap}, {rules.min_stock_costly})",
        "price": "raw_price is not null",
    }


def is_eligible(rules: Eligibility = Eligibility()) -> Column:
    """Return a predicate that is true if a parsed offer passes every rule, otherwise false or null."""
    return expr(" and ".join(_build_rule_conditions(rules).values()))


def build_failure_conditions(rules: Eligibility = Eligibility()) -> dict[str, Column]:
    """Map each rejection reason to a predicate on parsed offers. An eligible offer matches none of them."""
    rule_conditions = _build_rule_conditions(rules)
    failure_conditions = {
        "unparseable": "total_rate is null or raw_price is null",
        "rate": f"({rule_conditions['rate']}) is false",
        "rating": f"({rule_conditions['rating']}) is not true",
        "sales": f"({rule_conditions['sales']}) is not true",
        "stock": f"{rule_conditions['price']} and ({rule_conditions['stock']}) is not true",
    }
    return {reason: expr(condition) for reason, condition in failure_conditions.items()}


def filter_eligible(
    parsed_offers: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return the distinct offers that pass every rule."""
    return (
        parsed_offers.filter(is_eligible(rules))
        .select(
            "offer_id",
            "account",
            "keyword",
            "item_id",
            "product_link",
            "total_rate",
            "raw_price",
        )
        .distinct()
    )


def rejection_reasons(rules: Eligibility = Eligibility()) -> Column:
    """Return an array of all rejection reasons for a parsed offer, empty if it is eligible."""
    return array_compact(
        array(
            *(
                when(condition, reason)
                for reason, condition in build_failure_conditions(rules).items()
            )
        )
    )


def filter_rejected(
    parsed_offers: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return the offers that fail any rule, with all their ``reasons``. Duplicates are preserved."""
    rejected_offers = parsed_offers.filter(~is_eligible(rules).eqNullSafe(True))
    return rejected_offers.withColumn("reasons", rejection_reasons(rules)).select(
        "offer_id", *REJECTION_COLUMNS
    )


def count_rejection_reasons(rejections: DataFrame) -> DataFrame:
    """Count rejected offers by keyword and reason."""
    exploded = rejections.selectExpr("keyword", "explode(reasons) as reason")
    return exploded.groupBy("keyword", "reason").agg(F.count("*").alias("offers"))


def to_catalog_rows(
    parsed_offers: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Project offers to ``extra_columns`` and the catalog columns.

    The offers must include their run's ``account`` and raw ``hashtags``.
    """
    title = text.clean_title(text.null_to_empty("name"))
    derived_columns = {
        "hashtags": text.hashtags("hashtags"),
        "title": title,
        "search_phrase": text.search_phrase("shop_name", title),
    }
    column_mapping = {
        "product_link": "link",
        "shop_rating": "rating",
        "shopid": "shop_id",
        "item_id": "product_id",
    }
    products = parsed_offers.withColumns(derived_columns).withColumnsRenamed(
        column_mapping
    )
    return products.select(*extra_columns, "account", "link", *PRODUCT_DETAIL_COLUMNS)


def _select_eligible_listings(
    parsed_offers: DataFrame, rules: Eligibility
) -> DataFrame:
    """Select the catalog input columns of eligible offers, for deduplication before text columns are derived."""
    return parsed_offers.filter(is_eligible(rules)).select(
        "offer_id",
        *_RUN_KEYWORD_KEY,
        "account",
        "product_link",
        "item_id",
        "name",
        "shopid",
        "shop_name",
        "shop_rating",
        *OFFER_TERM_COLUMNS,
    )


def _with_hashtags(listings: DataFrame, runs: DataFrame) -> DataFrame:
    return lookup(listings, runs.select("run_id", "hashtags"), ["run_id"])


def build_eligible_products(
    parsed_offers: DataFrame, runs: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Build a catalog row for each eligible offer, including its ``offer_id``."""
    return to_catalog_rows(
        _with_hashtags(
            _select_eligible_listings(parsed_offers, rules).distinct(), runs
        ),
        ["offer_id"],
    )


def build_first_products(
    parsed_offers: DataFrame,
    runs: DataFrame,
    rules: Eligibility = Eligibility(),
    **aggregates: Column,
) -> DataFrame:
    """Build a catalog row from the first eligible offer per account and link.

    ``aggregates`` are computed over all eligible offers for that account and link.
    """
    first_offers = first_per_key(
        _select_eligible_listings(parsed_offers, rules),
        ["account", "product_link"],
        ["offer_id"],
        **aggregates,
    )
    return to_catalog_rows(
        _with_hashtags(first_offers, runs), ["offer_id", *aggregates]
    )


def take_first_eligible(
    parsed_offers: DataFrame, rules: Eligibility = Eligibility(), count: int = 1
) -> DataFrame:
    """Return the first ``count`` eligible offers per run and keyword; ``skipped`` counts the rejections before each."""
    eligible_offers = (
        parsed_offers.filter(is_eligible(rules))
        .select("offer_id", *_RUN_KEYWORD_KEY, "product_link")
        .distinct()
    )
    first_offers = top_n_per_key(
        eligible_offers, _RUN_KEYWORD_KEY, ["offer_id"], count, "place"
    )
    selections = first_offers.groupBy(*_RUN_KEYWORD_KEY).agg(
        expr("collect_list(struct(offer_id, product_link)) as picks")
    )
    rejected_offers = parsed_offers.filter(
        ~is_eligible(rules).eqNullSafe(True)
    ).selectExpr(*_RUN_KEYWORD_KEY, "offer_id as reject")
    return (
        lookup(rejected_offers, selections, _RUN_KEYWORD_KEY, "inner")
        .unionByName(selections, allowMissingColumns=True)
        .selectExpr(*_RUN_KEYWORD_KEY, "reject", "inline(picks)")
        .filter("reject is null or reject < offer_id")
        .groupBy(*eligible_offers.columns)
        .agg(count_distinct("reject").alias("skipped"))
    )


def apply_offer_limit(offers: DataFrame, runs: DataFrame) -> DataFrame:
    """Truncate each keyword's offers to its run's ``offer_limit``; the marketplace may return more than requested."""
    results = offers.select("offer_id", *_RUN_KEYWORD_KEY, "product_link").distinct()
    numbered = number_rows_by_id(results, _RUN_KEYWORD_KEY, "offer_id", "result_pos")
    return (
        lookup(numbered, runs.select("run_id", "offer_limit"), ["run_id"])
        .filter(f"result_pos <= coalesce(offer_limit, {DEFAULT_OFFER_LIMIT})")
        .select(*results.columns, "result_pos")
    )


def find_misparsed_rates(
    parsed_offers: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Return offers whose parsed rate differs from the source text, such as ``2.5%`` parsed as 25.

    ``wrongly_passes`` flags offers that meet the minimum rate only because of the parsing error.
    """
    has_two_numbers = "rlike '[0-9][^0-9]+[0-9]'"
    min_rate = rules.min_total_rate
    return (
        parsed_offers.filter(
            f"seller_commission_rate {has_two_numbers} or default_commission_rate {has_two_numbers}"
        )
        .withColumns(
            {
                "written_seller": first_decimal("seller_commission_rate"),
                "written_default": first_decimal("default_commission_rate"),
            }
        )
        .filter(
            "total_rate is not null and (seller_rate != written_seller or default_rate != written_default)"
        )
        .selectExpr(
            "offer_id",
            "seller_commission_rate",
            "default_commission_rate",
            "total_rate as parsed_total",
            "double(written_seller + written_default) as written_total",
            f"total_rate >= {min_rate} and written_seller + written_default < {min_rate} as wrongly_passes",
        )
        .distinct()
    )


def sweep_thresholds(
    parsed_offers: DataFrame,
    rules: Eligibility = Eligibility(),
    min_rates: Sequence[int] = (5, 10, 15),
    min_rating_tenths: Sequence[int] = (40, 45, 48),
    min_sales: Sequence[int] = (0, 30, 100),
) -> DataFrame:
    """Count the distinct offers, links and shops that pass each combination of the three thresholds.

    The combinations an offer passes are encoded as a bitmask across a few longs, and a link's or shop's mask is the
    bitwise OR of its offers' masks. The data is scanned and shuffled once, regardless of the number of combinations.
    """
    grid = list(product(min_rates, min_rating_tenths, min_sales))
    if not grid:
        raise ValueError("a sweep needs at least one value for each threshold")
    rate, rating_tenths, sold = min(grid)
    loosest_rules = replace(
        rules, min_total_rate=rate, min_rating=rating_tenths / 10, min_sold=sold
    )
    bit_exprs = [
        f"if(total_rate >= {rate} and shop_rating >= {rating_tenths / 10}D and historical_sold >= {sold}, "
        f"{1 << index % _WORD_BITS}L, 0L)"
        for index, (rate, rating_tenths, sold) in enumerate(grid)
    ]
    bitmasks_sql = ", ".join(
        " | ".join(bit_exprs[start : start + _WORD_BITS])
        for start in range(0, len(grid), _WORD_BITS)
    )
    bitmask_counts = (
        parsed_offers.filter(is_eligible(loosest_rules))
        .selectExpr("*", f"posexplode(array({bitmasks_sql})) as (word, passed)")
        .selectExpr(
            "stack(3, 'offers', string(offer_id), 'links', product_link, 'shops', string(shopid)) as (kind, id)",
            "word",
            "passed",
        )
        .filter("id is not null")
        .groupBy("kind", "id", "word")
        .agg(bit_or("passed").alias("passed"))
        .groupBy("kind", "word", "passed")
        .agg(F.count("*").alias("ids"))
    )
    # A zero-count placeholder ensures every combination gets an output row even when no offer passes.
    placeholder = parsed_offers.sparkSession.sql("select 'offers', 0, 0L, 0L")
    combinations_sql = ", ".join(
        f"struct{(*divmod(index, _WORD_BITS), *thresholds)}"
        for index, thresholds in enumerate(grid)
    )
    return (
        bitmask_counts.union(placeholder)
        .selectExpr(
            "*",
            f"inline(array({combinations_sql})) as (in_word, bit, min_rate, min_rating_tenths, min_sold)",
        )
        .groupBy("min_rate", "min_rating_tenths", "min_sold")
        .agg(
            *(
                expr(
                    f"sum(if(kind = '{kind}' and word = in_word, ids * getbit(passed, bit), 0)) as {kind}"
                )
                for kind in ("offers", "links", "shops")
            )
        )
    )

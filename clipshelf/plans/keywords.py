"""Search keyword performance, measured by the offers each keyword returned."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    when,
    xxhash64,
)

from clipshelf.functions.dates import utc_week
from clipshelf.functions.text import clean_title, lead_words, tokenize_title
from clipshelf.operators.expand import repeat_rows
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.lineage import written
from clipshelf.operators.picks import first_per_key
from clipshelf.plans.catalog import CATALOG_KEY
from clipshelf.plans.offers import is_eligible, unnest_offers
from clipshelf.settings import Eligibility


def compute_keyword_funnel(
    parsed_offers: DataFrame, products: DataFrame, rules: Eligibility = Eligibility()
) -> DataFrame:
    """Count total offers, eligible offers and new products per keyword.

    A product that is new to an account is attributed to the keyword of its first eligible offer.
    """
    offer_counts = (
        parsed_offers.select(
            "keyword", "run_id", "offer_id", is_eligible(rules).alias("is_eligible")
        )
        .distinct()
        .groupBy("keyword")
        .agg(
            count_distinct("run_id").alias("runs"),
            F.count("*").alias("offers"),
            count_if("is_eligible").alias("eligible"),
        )
    )
    candidates = parsed_offers.filter(
        is_eligible(rules) & isnotnull("product_link")
    ).selectExpr(
        "account", "product_link as link", "offer_id", "keyword", "est_commission"
    )
    new_product_stats = (
        first_per_key(candidates, CATALOG_KEY, ["offer_id"])
        .join(products.select(*CATALOG_KEY).distinct(), list(CATALOG_KEY), "anti")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("new_products"),
            F.sum("est_commission").alias("new_commission"),
        )
    )
    return offer_counts.join(new_product_stats, "keyword", "left").fillna(
        0, ["new_products", "new_commission"]
    )


def compute_keyword_overlap(offers: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of item sets for each pair of keywords that share an item.

    Items with the same keyword set are aggregated first, so pairs are generated once per distinct set
    rather than per item or offer, and every generated pair appears in the result. Large sets are expanded
    in chunks, so an item returned by every keyword does not cause task skew. Set size is bounded by
    the number of distinct keywords.
    """
    item_keywords = offers.filter("item_id is not null and keyword != ''").selectExpr(
        "item_id", "lower(keyword) as keyword"
    )
    keyword_sets = written(
        item_keywords.distinct()
        .groupBy("item_id")
        .agg(expr("sort_array(collect_list(keyword)) as keywords"))
        .groupBy("keywords")
        .agg(F.count("*").alias("items"))
    )
    exploded_sets = keyword_sets.selectExpr("explode(keywords) as keyword_a", "items")
    item_counts = exploded_sets.groupBy("keyword_a").agg(
        F.sum("items").alias("items_a")
    )
    pairs = (
        repeat_rows(
            keyword_sets.selectExpr("*", "size(keywords) - 1 as leaders"),
            "leaders",
            "place",
            chunk=32,
        )
        .selectExpr(
            "keywords[int(place)] as keyword_a",
            "explode(slice(keywords, int(place) + 2, leaders)) as keyword_b",
            "items",
        )
        .groupBy("keyword_a", "keyword_b")
        .agg(F.sum("items").alias("shared"))
    )
    pairs_with_counts = lookup(
        lookup(pairs, item_counts, ["keyword_a"]),
        item_counts.toDF("keyword_b", "items_b"),
        ["keyword_b"],
    )
    return pairs_with_counts.selectExpr(
        "keyword_a",
        "keyword_b",
        "items_a",
        "items_b",
        "shared",
        "shared / (items_a + items_b - shared) as jaccard",
    )


def greedy_set_cover(
    parsed_offers: DataFrame, rules: Eligibility = Eligibility(), count: int = 5
) -> DataFrame:
    """Greedily select up to ``count`` keywords per account, each adding the most uncovered eligible links.

    Each iteration selects a keyword for all accounts at once and removes the links it covers.
    """
    if count < 1:
        raise ValueError("count must be at least 1")
    eligible_offers = parsed_offers.filter(
        is_eligible(rules) & expr("keyword != '' and product_link is not null")
    )
    uncovered = eligible_offers.selectExpr(
        "account", "keyword", "product_link as link"
    ).distinct()
    selections = []
    for pick_no in range(1, count + 1):
        uncovered = written(uncovered)
        marginal_gains = uncovered.groupBy("account", "keyword").agg(
            F.count("*").alias("new_links")
        )
        best_keywords = written(
            first_per_key(marginal_gains, ["account"], [-col("new_links"), "keyword"])
        )
        selections.append(
            best_keywords.selectExpr(
                "account", f"{pick_no} as pick_no", "keyword", "new_links"
            )
        )
        covered = lookup(
            uncovered, best_keywords, ["account", "keyword"], "semi"
        ).select(*CATALOG_KEY)
        uncovered = lookup(uncovered, covered, CATALOG_KEY, "anti")
    return reduce(DataFrame.union, selections).selectExpr(
        "*",
        "sum(new_links) over (partition by account order by pick_no) as covered_links",
    )


def estimate_weekly_reach(offers: DataFrame, precision_bits: int = 13) -> DataFrame:
    """Estimate distinct links and shops per keyword and UTC week, plus an overall row with a null ``week``.

    The overall estimates merge the weekly HyperLogLog sketches, so the offers are scanned once. The standard
    error is about 1% at 13 bits and halves with every two additional bits.
    """
    measures = {"links": "product_link", "shops": "shopid"}
    # Hash the values first because HLL sketches ignore empty strings.
    sketches = [
        hll_sketch_agg(when(isnotnull(column), xxhash64(column)), precision_bits).alias(
            name
        )
        for name, column in measures.items()
    ]
    weekly_sketches = (
        unnest_offers(offers)
        .groupBy("keyword", utc_week("fetched_at").alias("week"))
        .agg(*sketches)
    )
    return (
        weekly_sketches.selectExpr(
            "keyword", "explode(array(week, null)) as week", *measures
        )
        .groupBy("keyword", "week")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures)
        )
    )


def estimate_commission_quantiles(
    parsed_offers: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate the p50, p90 and p99 commission per keyword, with a relative rank error of ``1 / accuracy``."""
    return (
        parsed_offers.select("keyword", "offer_id", "est_commission")
        .distinct()
        .groupBy("keyword")
        .agg(
            F.count("est_commission").alias("offers"),
            percentile_approx("est_commission", [0.5, 0.9, 0.99], accuracy).alias(
                "quantiles"
            ),
        )
        .filter("offers > 0")
        .selectExpr(
            "keyword",
            "offers",
            "quantiles[0] as p50",
            "quantiles[1] as p90",
            "quantiles[2] as p99",
        )
    )


def find_frequent_title_words(offers: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return words that appear in at least ``min_share`` of offer titles, flagging those that are already keywords.

    Titles repeat, so they are aggregated first and each distinct title is tokenized once. This makes exact
    counts about as cheap as a sketch.
    """
    offer_titles = unnest_offers(offers).select("offer_id", "name").distinct()
    title_counts = written(
        offer_titles.groupBy("name").agg(F.count("*").alias("offers"))
    )
    total_offers = title_counts.selectExpr("sum(offers)").scalar()
    frequent_words = (
        title_counts.select(
            explode(array_distinct(tokenize_title(clean_title("name")))).alias("word"),
            "offers",
        )
        .groupBy("word")
        .agg(F.sum("offers").alias("offers"))
        .filter(col("offers") / total_offers >= min_share)
    )
    return flag_matches(
        frequent_words,
        offers.selectExpr("lower(keyword) as word"),
        ["word"],
        "is_keyword",
    )


def summarize_title_labels(offers: DataFrame, word_count: int = 3) -> DataFrame:
    """Count offers, items and shops per label, defined as the first ``word_count`` words of the raw title."""
    return (
        unnest_offers(offers)
        .select(
            "offer_id",
            lead_words("name", word_count).alias("lead_words"),
            "item_id",
            "shopid",
        )
        .distinct()
        .groupBy("lead_words")
        .agg(
            F.count("*").alias("offers"),
            count_distinct("item_id").alias("items"),
            count_distinct("shopid").alias("shops"),
        )
    )

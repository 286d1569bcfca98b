"""Recommend shops that are missing from an account's catalog but appear in those of similar accounts.

Shops that share accounts are clustered into topics by label propagation over all account-shop pairs. A shop's score
for an account is its popularity (number of accounts) times the account's affinity for its topic. Every account
therefore ranks a topic's shops in the same order, so the exact top N can be read from the per-topic rankings without
an all-pairs comparison of accounts or shops. The cost is linear in the number of account-shop pairs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod

from clipshelf.functions.chance import random_key
from clipshelf.operators.expand import repeat_rows
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import release_checkpoints, written
from clipshelf.operators.ordered import number_rows_by_id, number_rows_by_order
from clipshelf.operators.picks import top_n_per_key
from clipshelf.plans.videos import SHOP_KEY
from clipshelf.sources.workspace import Workspace

_ITERATIONS = 6

# Smoothing pseudo-counts that prevent extreme scores for nearly empty topics and small accounts.
_TOPIC_PRIOR = 10
_AFFINITY_PRIOR = 3


def get_account_shops(products: DataFrame) -> DataFrame:
    """Return each account's distinct shops, marking every fifth in catalog insertion order as ``held_out``."""
    shops = (
        products.filter("shop_id is not null")
        .groupBy(*SHOP_KEY)
        .agg(F.min("product_row").alias("first_row"))
    )
    return number_rows_by_id(shops, ["account"], "first_row", "place").selectExpr(
        *SHOP_KEY, "place % 5 = 0 as held_out"
    )


def _count_account_topics(
    account_shops: DataFrame, shops: DataFrame, topics: int
) -> DataFrame:
    """Count each account's shops in total (``shops``) and per topic (the ``counts`` array)."""
    counts_sql = ", ".join(f"count_if(topic = {topic})" for topic in range(topics))
    by_account = lookup(account_shops, shops, ["shop_id"]).groupBy("account")
    return by_account.agg(
        F.count("*").alias("shops"), expr(f"array({counts_sql}) as counts")
    )


def _topic_sizes(shops: DataFrame, topics: int) -> list[int]:
    sizes = dict(shops.groupBy("topic").agg(F.sum("holders")).collect())
    return [sizes.get(topic, 0) for topic in range(topics)]


def _reassign_topics(
    account_shops: DataFrame, shops: DataFrame, topics: int
) -> DataFrame:
    """Assign each shop to the topic with the largest share of its accounts' other shops, normalized by topic size.

    Shares are scaled to integers so that sums and ties do not depend on summation order.
    """
    shares_sql = ", ".join(
        f"sum(bigint(1e9 * (counts[{topic}] - int(topic = {topic})) / shops))"
        for topic in range(topics)
    )
    scores_sql = ", ".join(
        f"shares[{topic}] / ({size + _TOPIC_PRIOR} - if(topic = {topic}, holders, 0))"
        for topic, size in enumerate(_topic_sizes(shops, topics))
    )
    return (
        lookup(
            lookup(account_shops, shops, ["shop_id"]),
            _count_account_topics(account_shops, shops, topics),
            ["account"],
        )
        .groupBy("shop_id", "holders", "topic")
        .agg(expr(f"array({shares_sql}) as shares"))
        .selectExpr("shop_id", "holders", f"array({scores_sql}) as pulls")
        .selectExpr(
            "shop_id",
            "holders",
            "int(array_position(pulls, array_max(pulls))) - 1 as topic",
        )
    )


def fit_shop_topics(account_shops: DataFrame, topics: int, seed: int = 0) -> DataFrame:
    """Cluster shops and return each with its account count (``holders``) and zero-based ``topic``."""
    shops = account_shops.groupBy("shop_id").agg(F.count("*").alias("holders"))
    shops = written(
        shops.withColumn(
            "topic",
            pmod(random_key(seed, "topics", "shop_id"), lit(topics)).cast("int"),
        )
    )
    for _ in range(_ITERATIONS):
        previous_shops = shops
        shops = written(_reassign_topics(account_shops, shops, topics))
        release_checkpoints(previous_shops)
    return shops


def recommend_shops(
    account_shops: DataFrame, count: int = 10, seed: int = 0, topics: int = 24
) -> DataFrame:
    """Return the top ``count`` shops that each account does not already have. Ties go to the lowest shop id.

    An account's affinity for a topic is the smoothed ratio of its observed to its expected shop count in that topic.
    """
    shops = fit_shop_topics(account_shops, topics, seed)
    sizes = _topic_sizes(shops, topics)
    expected_count = (
        col("shops") * lit([size / max(sum(sizes), 1) for size in sizes])[col("topic")]
    )
    affinities = (
        _count_account_topics(account_shops, shops, topics)
        .selectExpr("account", "shops", "posexplode(counts) as (topic, own)")
        .withColumn(
            "liking",
            (col("own") + _AFFINITY_PRIOR) / (expected_count + _AFFINITY_PRIOR),
        )
    )
    # Take enough ranks per topic that ``count`` shops remain after excluding the account's own, if the topic has them.
    ranks = repeat_rows(
        affinities.withColumn("depth", col("own") + count), "depth", "step"
    )
    ranked_shops = number_rows_by_order(
        shops, ["topic"], [desc("holders"), "shop_id"], "place"
    )
    top_shops = lookup(
        ranks.withColumn("place", col("step") + 1),
        ranked_shops,
        ["topic", "place"],
        "inner",
    )
    candidates = top_shops.join(account_shops, list(SHOP_KEY), "anti").withColumn(
        "score", expr("liking * holders")
    )
    recommendations = top_n_per_key(
        candidates, ["account"], [desc("score"), "shop_id"], count, "suggestion_no"
    )
    return recommendations.select("account", "suggestion_no", "shop_id", "score")


def shop_recommendations(
    spark: SparkSession,
    inputs: str,
    store: str | None = None,
    *,
    count: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Recommend ``count`` shops to every account. The evaluation metric is the number of hits on held-out shops."""
    workspace = Workspace(spark, inputs, store)
    account_shops = written(get_account_shops(workspace.read("products")))
    recommendations = recommend_shops(
        account_shops.filter("not held_out").drop("held_out"), count, seed
    )
    recommendations = workspace.save("shop_suggestions", recommendations).read()
    metrics = recommendations.join(
        account_shops.filter("held_out"), list(SHOP_KEY), "full"
    ).selectExpr(
        "count(suggestion_no) as suggestions",
        "count(held_out) as held_out_shops",
        "count_if(held_out and suggestion_no is not null) as hits",
    )
    workspace.save("shop_recommendations_quality", metrics)
    return recommendations

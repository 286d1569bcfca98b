"""Test skewed joins with adaptive query execution (AQE) and broadcast joins disabled."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from clipshelf.cli import get_entry_points
from clipshelf.operators.joins import lookup
from clipshelf.operators.skew import find_hot_keys, salted_lookup
from clipshelf.plans import audits, bundles, groups, search
from clipshelf.plans.videos import find_orphan_videos
from tests.helpers import assert_matches_sql, make_df, collect_tuples
from tests.rows import product, make_search_page, make_video


@pytest.fixture(autouse=True)
def rigid_session(configure):
    base_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    configure(base_config | {"spark.sql.shuffle.partitions": "16"})


def largest_task_share(df: DataFrame) -> float:
    partition_counts = Counter(collect_tuples(df.selectExpr("spark_partition_id()")))
    return max(partition_counts.values()) / partition_counts.total()


def test_only_hot_keys_are_salted_in_proportion_to_row_count(spark):
    df = spark.range(6000).selectExpr(
        "case when id < 2000 then -1 when id < 2500 then -2 else id end as key"
    )
    hot_keys = find_hot_keys(df, ["key"])
    salt_counts = dict(
        collect_tuples(df.distinct().select("key", hot_keys.pieces_of(["key"])))
    )
    assert len(hot_keys.pieces) == 2 and (salt_counts[-1], salt_counts[-2]) == (22, 6)
    assert sum(count > 1 for count in salt_counts.values()) < 20
    assert find_hot_keys(df.groupBy("key").count(), ["key"], "count") == hot_keys
    assert (
        not find_hot_keys(spark.range(6000), ["id"]).pieces
        and not find_hot_keys(spark.range(0), ["id"]).pieces
    )


@pytest.mark.parametrize(
    ("how", "nulls_match"),
    [("left", False), ("inner", True), ("semi", False), ("anti", True)],
)
def test_salted_lookup_matches_plain_join(spark, how, nulls_match):
    df = spark.range(900).selectExpr(
        "id", "case id % 4 when 0 then 2 when 1 then null when 2 then 3 else id end key"
    )
    lookup_df = spark.range(0, 900, 3).selectExpr(
        "nullif(id, 0) as key", "-id as value"
    )
    join_condition = expr("key <=> other" if nulls_match else "key = other")
    expected = collect_tuples(
        df.join(lookup_df.toDF("other", "value"), join_condition, how).drop("other")
    )
    assert (
        collect_tuples(
            salted_lookup(df, lookup_df, ["key"], ["id"], how, nulls_match=nulls_match)
        )
        == expected
    )
    assert (
        collect_tuples(lookup(df, lookup_df, ["key"], how, nulls_match=nulls_match))
        == expected
    )


@pytest.mark.parametrize(
    "turned_off", ["spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled"]
)
def test_lookup_is_salted_when_aqe_skew_join_is_disabled(spark, configure, turned_off):
    configure(
        {
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({turned_off: "false"})
    keys = [(7, None, i)[i % 3] for i in range(3000)]
    df = spark.createDataFrame(enumerate(keys), "`row.id` bigint, key int").withColumn(
        "tags", expr("map(1, 2)")
    )
    joined_df = lookup(
        df, spark.range(3000).selectExpr("id as key", "-id as value"), ["key"]
    ).drop("tags")
    assert collect_tuples(joined_df) == [
        (i, key, key and -key) for i, key in enumerate(keys)
    ]
    assert largest_task_share(joined_df) < 1 / 6


def test_lookup_distributes_rows_that_differ_only_in_struct_fields(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 7, id) as key", "'failed' as status", "struct(id) as moment"
    )
    assert (
        largest_task_share(lookup(df, spark.range(3000).toDF("key"), ["key"], "semi"))
        < 1 / 6
    )


def test_lookup_is_lazy_when_aqe_handles_skew(spark, configure):
    configure({"spark.sql.adaptive.enabled": "true"})
    failing_df = spark.range(9).selectExpr(
        "id", "bigint(raise_error('counted')) as key"
    )
    assert lookup(failing_df, spark.range(9).toDF("key"), ["key"]).columns == [
        "id",
        "key",
    ]


def test_lookup_skips_salting_for_key_only_and_streaming_inputs(spark):
    lookup_df = spark.range(2).selectExpr("id as value", "-id as negated")
    assert (
        collect_tuples(
            lookup(spark.range(99).selectExpr("1L as value"), lookup_df, ["value"])
        )
        == [(1, -1)] * 99
    )
    assert lookup(
        spark.readStream.format("rate").load(), lookup_df, ["value"]
    ).isStreaming


def test_catalog_with_skewed_shop_and_phrase_is_distributed_across_tasks(spark):
    products_df = make_df(
        spark,
        "products",
        [product(i, shop=i % 200 if i % 3 else 1) for i in range(3000)],
    )
    products_df = products_df.withColumn("search_phrase", col("shop_id").cast("string"))
    videos_df = make_df(
        spark, "videos", [make_video(i, shop=i if i % 3 else 999) for i in range(3000)]
    )
    assert largest_task_share(groups.sample_groups(products_df, "shop_id", 0)) < 1 / 6
    assert largest_task_share(audits.find_phrase_conflicts(products_df)) < 1 / 6
    assert largest_task_share(find_orphan_videos(videos_df, products_df)) < 1 / 6


@pytest.mark.parametrize(
    "name",
    ["catalog_validation", "page_acceptance", "stale_products", "uploaded_line_report"],
)
def test_results_match_reference_sql_without_aqe(spark, odd_inputs, name):
    assert_matches_sql(get_entry_points()[name](spark, odd_inputs), odd_inputs, name)


def test_bundles_for_skewed_shop_are_distributed_across_tasks(spark):
    videos_df = make_df(
        spark, "videos", [make_video(i, shop=i if i % 3 else 1) for i in range(3000)]
    )
    products_df = make_df(
        spark, "products", [product(shop_id, shop=shop_id) for shop_id in range(3000)]
    )
    assert (
        largest_task_share(bundles.build_best_bundles(videos_df, products_df)) < 1 / 6
    )
    assert (
        largest_task_share(bundles.build_random_bundles(videos_df, products_df)) < 1 / 6
    )


def test_search_results_for_skewed_phrase_are_distributed_across_tasks(spark):
    phrases = [f"Acme mug {i if i % 3 else 1}" for i in range(3000)]
    pages_df = make_df(
        spark,
        "search_pages",
        [make_search_page(i, phrase, "") for i, phrase in enumerate(phrases)],
    )
    owners_df = search.find_phrase_owners(
        make_df(spark, "products", map(product, range(3000)))
    )
    results_df = search.parse_search_results(pages_df)
    assert (
        largest_task_share(
            results_df.join(owners_df, list(search.PHRASE_KEY)).filter(
                "link is not null"
            )
        )
        > 1 / 3
    )
    assert (
        largest_task_share(
            search.match_results(results_df, owners_df, pages_df).filter(
                "link is not null"
            )
        )
        < 1 / 6
    )

"""Test generic operators against brute-force reference results and on skewed keys."""

from itertools import groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, spark_partition_id

from clipshelf.operators import lineage, ordered
from clipshelf.operators.expand import repeat_rows
from clipshelf.operators.joins import flag_matches, lookup
from clipshelf.operators.merge import count_merge_rows, merge_keep_first
from clipshelf.operators.picks import (
    first_per_key,
    last_per_key,
    top_n_per_key,
    deduplicate_sparse,
)
from tests.helpers import timestamp_at, make_df, records, collect_tuples

NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing so that small test tables still span partition boundaries."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def largest_task_share(df) -> float:
    partition_counts = (
        df.select(spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .value_counts()
    )
    counts = partition_counts.field("counts").to_pylist()
    return max(counts) / sum(counts)


def test_null_keys_match_only_in_null_safe_joins(spark):
    left_df = make_df(spark, "key string", [("a",), ("",), (None,)])
    right_df = make_df(spark, "key string, value int", [("a", 1), (None, 2)])
    assert collect_tuples(lookup(left_df, right_df, ["key"])) == [
        (None, None),
        ("", None),
        ("a", 1),
    ]
    assert collect_tuples(lookup(left_df, right_df, ["key"], nulls_match=True)) == [
        (None, 2),
        ("", None),
        ("a", 1),
    ]
    assert collect_tuples(
        flag_matches(left_df, right_df.union(right_df), ["key"], "found")
    ) == [(None, False), ("", False), ("a", True)]


def test_lookup_splits_hot_key_unlike_plain_join(spark, configure):
    configure(
        NO_BROADCAST_CONFIG
        | {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "xxhash64(id) as payload"
    )
    counts_df = df.groupBy("key").count()
    assert largest_task_share(df.join(counts_df, "key", "left")) > 1 / 3
    assert largest_task_share(lookup(df, counts_df, ["key"])) < 1 / 5


def test_row_numbering_distributes_single_group_across_tasks(
    spark, configure, many_partitions
):
    configure(NO_BROADCAST_CONFIG)
    df = lineage.checkpoint_rows(
        spark.range(100_000).selectExpr("'hot' as key", "id * 50 as id")
    )
    numbered_df = ordered.number_rows_by_id(df, ["key"], "id", "number")
    assert numbered_df.filter("number != id / 50 + 1").isEmpty()
    assert largest_task_share(numbered_df) < 1 / 3


def test_first_and_last_per_key_preserve_nulls_in_selected_row(spark):
    df = make_df(
        spark,
        "key int, place int, value int",
        [(None, 2, 5), (None, 1, None), (7, 1, 3), (7, 2, None)],
    )
    assert collect_tuples(first_per_key(df, ["key"], ["place"], rows=F.count("*"))) == [
        (None, 1, None, 2),
        (7, 1, 3, 2),
    ]
    assert collect_tuples(last_per_key(df, ["key"], ["place"])) == [
        (None, 2, 5),
        (7, 2, None),
    ]


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_key_supports_small_and_large_limits(spark, count):
    df = spark.range(4000).selectExpr("nullif(id % 2, 0) as key", "id")
    expected = [
        (key, rank, 4000 + (key or 0) - 2 * rank)
        for key in (None, 1)
        for rank in range(1, count + 1)
    ]
    assert (
        collect_tuples(
            top_n_per_key(df, ["key"], [desc("id")], count, "place"),
            "key",
            "place",
            "id",
        )
        == expected
    )


def test_running_totals_carry_across_block_boundaries(spark):
    rng = Random(1)
    ids = [
        base_id + offset
        for base_id in (-(2**63) + 9, -(2**16), 0, 2**16, 2**40, 2**63 - 9)
        for offset in range(-8, 8)
    ]
    rows = [(rng.choice("aab"), row_id, rng.choice([None, -2, 1, 5])) for row_id in ids]
    expected = [
        (
            *row,
            sum(
                amount or 0
                for key, row_id, amount in rows
                if key == row[0] and row_id < row[1]
            ),
        )
        for row in rows
    ]
    df = make_df(
        spark, "key string, id bigint, amount int", rng.sample(rows, len(rows))
    )
    assert collect_tuples(
        ordered.running_totals_by_id(df, ["key"], "id", ["amount"])
    ) == sorted(expected)


def test_row_numbering_supports_custom_sort_order(spark, many_partitions):
    df = make_df(
        spark, "key int, word string", [(1, "b"), (2, "x"), (1, "é"), (1, "B")]
    )
    numbered_df = ordered.number_rows_by_order(df, ["key"], [desc("word")], "number")
    assert collect_tuples(numbered_df) == [
        (1, "B", 3),
        (1, "b", 2),
        (1, "é", 1),
        (2, "x", 1),
    ]


def random_events(seed: int, count: int) -> list[tuple]:
    choice = Random(seed).choice
    timestamps = [
        timestamp_at(minutes=20 * step, microseconds=offset)
        for step in range(12)
        for offset in (-1, 0)
    ]
    return [
        (choice("aab"), choice(timestamps), tiebreaker, choice([1, 1, 1, 2, None]))
        for tiebreaker in range(count)
    ]


def test_as_of_join_matches_latest_fact_at_or_before_each_probe(spark, many_partitions):
    schema = "key string, moment timestamp, tie int, value int"
    facts = random_events(1, 25)
    probes = [*random_events(2, 60), ("unknown", timestamp_at(), 60, None)]
    probes_df = make_df(spark, schema, probes).selectExpr(
        "key", "moment", "tie as probe"
    )
    joined_df = ordered.as_of_join(
        probes_df, make_df(spark, schema, facts), ["key"], "moment", "tie"
    )
    expected = [
        (
            probe_id,
            *max(
                (fact for fact in facts if fact[0] == key and fact[1] <= timestamp),
                default=[None] * 4,
            )[2:],
        )
        for key, timestamp, probe_id, _ in probes
    ]
    assert collect_tuples(joined_df, "probe", "fact.tie", "fact.value") == expected


def test_as_of_join_distributes_probes_with_same_key_and_timestamp(
    spark, many_partitions
):
    probes_df = spark.range(40_000).selectExpr(
        "'hot' as key", "timestamp_seconds(5) as moment", "id"
    )
    facts_df = spark.range(10).selectExpr(
        "'hot' as key", "timestamp_seconds(id) as moment", "id as tie"
    )
    joined_df = ordered.as_of_join(probes_df, facts_df, ["key"], "moment", "tie")
    assert collect_tuples(joined_df.groupBy("fact.tie").count()) == [(5, 40_000)]
    assert largest_task_share(joined_df) < 1 / 2


def test_build_versions_groups_consecutive_equal_values(spark, many_partitions):
    rows, expected = random_events(3, 80), []
    for key, history in groupby(sorted(rows), lambda row: row[0]):
        runs = [list(run) for _, run in groupby(history, lambda row: row[3])]
        end_times = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, i + 1, run[0][3], run[0][1], end_times[i], len(run))
            for i, run in enumerate(runs)
        ]
    df = make_df(spark, "key string, moment timestamp, tie int, value int", rows)
    assert (
        collect_tuples(ordered.build_versions(df, "key", "moment", "tie", ["value"]))
        == expected
    )


def test_repeat_rows_expands_large_counts_exactly(spark):
    repeated_df = repeat_rows(
        make_df(spark, "times int", [(25_001,), (1,), (0,), (-1,), (None,)]),
        "times",
        "step",
    )
    summary_df = repeated_df.groupBy("times").agg(
        F.count("*"), count_distinct("step"), F.min("step"), F.max("step")
    )
    assert collect_tuples(summary_df) == [
        (1, 1, 1, 0, 0),
        (25_001, 25_001, 25_001, 0, 25_000),
    ]


def test_merge_prefers_existing_rows_then_earliest_incoming_rows(spark):
    existing_df = make_df(
        spark,
        "id int, key string, value string",
        [(9, "a", "repeat"), (5, "a", "stored")],
    )
    incoming_rows = [
        (1, "a", "late"),
        (3, "b", "second"),
        (2, "b", "first"),
        (4, None, "x"),
        (5, None, "y"),
    ]
    incoming_df = make_df(spark, "place int, key string, value string", incoming_rows)
    merged_df = merge_keep_first(existing_df, incoming_df, ["key"], "id", ["place"])
    assert collect_tuples(merged_df, "key", "value", "is_new") == [
        (None, "x", True),
        ("a", "stored", False),
        ("b", "first", True),
    ]
    assert records(count_merge_rows(merged_df)) == [
        {"existing_rows": 2, "new_rows": 5, "merged_rows": 7, "distinct_rows": 3}
    ]


def test_deduplicate_sparse_is_exact_despite_hash_collisions(spark):
    # Spark's hash functions skip nulls, so the first two keys have the same hash.
    unique_rows = [
        ("a", None, 1),
        (None, "a", 2),
        (None, None, 3),
        ("a", "b", 4),
        ("a", "c", 5),
    ]
    df = make_df(
        spark,
        "x string, y string, id int",
        [(None, None, 7), ("a", "b", 6), *unique_rows, ("a", "b", 4)],
    )
    deduplicated_df = deduplicate_sparse(df, ["x", "y"], ["id"])
    assert collect_tuples(deduplicated_df, "id", "x", "y") == [
        (row_id, x, y) for x, y, row_id in unique_rows
    ]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = lineage.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path for path in lineage.written(spark.range(3)).inputFiles()
    )


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_release_checkpoints_deletes_only_recorded_writes(spark):
    before_df = lineage.written(spark.range(3))
    with lineage.recording_writes() as outer_writes:
        first_df = lineage.written(before_df)
        with lineage.recording_writes() as inner_writes:
            second_df = lineage.written(first_df)
    after_df = lineage.written(second_df)
    assert (outer_writes, inner_writes) == ([first_df, second_df], [second_df])

    paths = [
        Path(df.inputFiles()[0].removeprefix("file:"))
        for df in (before_df, first_df, second_df, after_df)
    ]
    lineage.release_checkpoints(*outer_writes)
    assert [path.exists() for path in paths] == [True, False, False, True]

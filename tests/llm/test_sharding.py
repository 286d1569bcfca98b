"""Tests for Hilbert curve indexing, shard invariants and shard pruning."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, col, length

from clipshelf.llm.sharding import assign_shards, with_curve_index, write_shards
from tests.helpers import make_df, records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_checked_rows


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 3), (2, 4), (3, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = [f"axis_{i}" for i in range(dimensions)]
    cells = make_df(
        spark,
        ", ".join(f"{axis} bigint" for axis in axes),
        product(range(1 << bits), repeat=dimensions),
    )
    path = collect_tuples(
        with_curve_index(cells.withColumn("cell", array(*axes)), axes, bits),
        "curve_index",
        "cell",
    )
    assert [index for index, _ in path] == list(range(1 << bits * dimensions))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def collect_by_shard(rows: list[dict]) -> list[list[dict]]:
    """Group rows by shard, asserting that slots are contiguous and ordered by curve index."""
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    assert all(
        prev["curve_index"] <= curr["curve_index"] for prev, curr in pairwise(rows)
    )
    shards = defaultdict(list)
    for row in rows:
        assert row["slot"] == len(shards[row["shard"]])
        shards[row["shard"]].append(row)
    return list(shards.values())


@pytest.fixture
def skewed(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, "x" * rng.randint(0, 300), rng.choice(["a", "é", "", None]))
        for doc_id in range(600)
    ]
    rows += [(7, "copy", "hot")] * 400 + [
        (None, text, None) for text in EDGE_CASE_TEXTS
    ]
    return documents(spark, rows, ", source string").withColumn(
        "length", length("text")
    )


def test_shard_row_counts_differ_by_at_most_one_despite_skew(skewed):
    shards = collect_by_shard(
        collect_checked_rows(assign_shards(skewed, ["source", "length"], 8))
    )
    assert sorted(map(len, shards)) == [125] + [126] * 7


def test_shards_match_reference_quantise_sort_and_split(spark):
    rng = random.Random(1)
    xs, ys, ids = (rng.sample(range(10**6), 400) for _ in range(3))
    grid = make_df(spark, "x bigint, y bigint", product(range(4), repeat=2)).selectExpr(
        "*", "x * 4 + y as cell"
    )
    curve_index_by_cell = dict(
        collect_tuples(with_curve_index(grid, ["x", "y"], 2), "cell", "curve_index")
    )
    cells = [
        sorted(xs).index(x) // 100 * 4 + sorted(ys).index(y) // 100
        for x, y in zip(xs, ys)
    ]
    ordered_ids = [
        doc_id for _, doc_id in sorted(zip(map(curve_index_by_cell.get, cells), ids))
    ]

    sharded_df = assign_shards(
        make_df(spark, "x int, y int, doc_id bigint", zip(xs, ys, ids)),
        ["x", "y"],
        5,
        bits=2,
    )
    expected = [
        (*divmod(position, 80), doc_id) for position, doc_id in enumerate(ordered_ids)
    ]
    assert collect_tuples(sharded_df, "shard", "slot", "doc_id") == expected


def test_shard_weights_are_within_max_row_weight_of_mean(skewed):
    shards = collect_by_shard(
        collect_checked_rows(
            assign_shards(skewed, ["source", "length"], 5, weight=col("length"))
        )
    )
    weights = [sum(row["length"] or 1 for row in shard) for shard in shards]
    assert len(weights) == 5 and all(
        abs(weight - sum(weights) / 5) <= 300 for weight in weights
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards_and_all_null_dimension(spark, count):
    sharded_df = assign_shards(
        documents(spark, [(doc_id, None) for doc_id in range(count)]),
        ["text", "doc_id"],
        8,
    )
    assert [
        len(shard) for shard in collect_by_shard(collect_checked_rows(sharded_df))
    ] == [1] * count


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = spark.range(4096).selectExpr(
        "id as doc_id", "'s' || (10 + id % 64) as source", "pow(2, id div 64) as size"
    )
    dimensions = ["source", "size"]
    manifest = records(
        write_shards(
            assign_shards(grid, dimensions, 16), str(tmp_path / "shards"), dimensions
        )
    )
    assert sum(file["rows"] for file in manifest) == 4096
    for name, value in (("source", "s20"), ("size", 1024)):
        assert (
            len(
                {
                    file["shard"]
                    for file in manifest
                    if file["lowest"][name] <= value <= file["highest"][name]
                }
            )
            == 4
        )

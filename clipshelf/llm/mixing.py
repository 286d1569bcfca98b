"""Weighted source mixing using pivotal sampling (dependent rounding).

A source with a sampling rate of 1.4 includes each document once, plus a second copy with probability 0.4.
Independent draws would miss the target by an error that grows with the square root of the document count. Pivotal
sampling instead pairs undecided documents and randomly shifts probability mass between them until one is decided,
preserving both the total word count and each document's expectation (Deville and Tillé, "Unequal probability
sampling without replacement through a splitting method", 1998). Sampling runs as a tree reduction: each node passes
at most one undecided document to its parent, so a task processes one node at a time regardless of source size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    xxhash64,
)

from clipshelf.llm.arrays import is_space, mix64, find_runs, to_bytes
from clipshelf.llm.frames import join_lookup, staged, use_small_batches
from clipshelf.operators.joins import lookup
from clipshelf.operators.ordered import number_rows_by_order, running_totals_by_order

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``."""


def weights_by_name(
    weights: Mapping[str | None, float], default_weight: float = 0
) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return lookup(sources, weights_df, ["source"], nulls_match=True).fillna(
            {"weight": default_weight}
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = number_rows_by_order(sources, [], [asc_nulls_last("source")], "rank")
        weight = lit([float(weight) for weight in weights])[
            ((col("rank") - 1) % len(weights)).cast("int")
        ]
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""

    @arrow_udf("long")
    def count_words(texts: pa.Array) -> pa.Array:
        data, bounds = to_bytes(texts)
        return pa.array(np.diff(find_runs(~is_space(data), bounds).bounds))

    return count_words(text)


def _compute_source_targets(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its limit.

    As the level rises, sources saturate in order of ``limit / weight``. Capping any prefix of that order and
    dividing the remainder by weight gives a lower bound on the level, and the correct prefix gives it exactly.
    """
    sources = staged(
        sources.withColumns(
            {
                "weight": expr("greatest(weight, 0D)"),
                "limit": col("source_size") * max_copies,
            }
        )
    )
    total_size, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = running_totals_by_order(
        sources.filter("weight > 0"),
        [],
        [expr("limit / weight"), "source"],
        ["limit", "weight"],
    )
    remaining_weight = greatest((total_weight or 0) - col("weight_before"), "weight")
    level = running_totals.agg(
        F.max((share * (total_size or 0) - col("limit_before")) / remaining_weight)
    ).first()[0]
    return sources.select(
        "source",
        "source_size",
        least("limit", col("weight") * (level or 0.0)).alias("target"),
    )


def pivotal_sample(
    probs: np.ndarray, masses: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Round all but at most one probability to 0 or 1, preserving expectations and the sum of ``probs * masses``.

    Two documents are paired at most once, so combining their hashes gives a fresh draw that is reproducible across runs.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > 1:
        left, right = undecided[:-1:2], undecided[1::2]
        expected_left = probs[left] * masses[left]
        expected_right = probs[right] * masses[right]
        gain = np.minimum(masses[left] - expected_left, expected_right)
        loss = np.minimum(masses[right] - expected_right, expected_left)
        draw = mix64(mix64(hashes[left]) + hashes[right].astype(np.uint64)) / 2.0**64
        left_wins = draw * (gain + loss) < loss
        winner = np.where(left_wins, left, right)
        loser = np.where(left_wins, right, left)
        expected_total = expected_left + expected_right
        probs[winner] = np.minimum(expected_total / masses[winner], 1)
        probs[loser] = np.clip((expected_total - masses[winner]) / masses[loser], 0, 1)
    return probs


def _sample_tree_node(node: pa.Table) -> pa.Table:
    """Run pivotal sampling on one node, sorted by mass so that large documents are paired with similarly large ones."""
    node = node.sort_by([("mass", "descending"), ("ticket", "ascending")])
    probs = pivotal_sample(
        *(node[name].to_numpy() for name in ("chance", "mass", "ticket"))
    )
    return node.set_column(
        node.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def _round_probabilities(
    units: DataFrame, max_source_units: int, fan_in: int
) -> DataFrame:
    """Run pivotal sampling as a tree reduction per source, starting from the leaves in the ``node`` column."""
    decided_dfs = []
    num_nodes = max(max_source_units, 1)
    while num_nodes > 1:
        sampled = staged(
            units.groupBy("source", "node").applyInArrow(
                _sample_tree_node, units.schema
            )
        )
        decided_dfs.append(sampled.filter("chance in (0, 1)"))
        units = sampled.filter("chance not in (0, 1)").withColumn(
            "node", expr(f"node div {fan_in}")
        )
        num_nodes = -(-num_nodes // fan_in)
    return reduce(DataFrame.unionByName, decided_dfs, units)


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    *,
    share: float = 1.0,
    max_copies: int = 1,
    seed: int = 0,
    fan_in: int = 8192,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix. Requires a ``source`` column.

    A budget of ``share`` times the total word count is allocated to sources by weight. Each source is capped at
    ``max_copies`` times its own word count, and any excess is redistributed to the others. Also adds the document's
    ``size`` in words, its source's ``source_size`` and ``target``, and the sampled word count ``taken``. The last
    undecided document of each source is rounded to the nearest integer, so the sampled word count is within half
    a document of the target. Each task holds about ``fan_in`` documents. The result depends on the rows and
    the ``seed``, but not on the partitioning.

    A null source is treated as a regular source, and null or negative weights count as 0. Documents with no words
    get zero copies. Rows with the same source, id and text, including null ids, are sampled together as one document.
    """
    if share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "needs a share of at least 0, max_copies of at least 1, and a fan_in of at least 2"
        )
    use_small_batches(docs.sparkSession)
    keys = {
        "source": col("source"),
        "doc_id": col("doc_id"),
        "text_hash": xxhash64("text"),
    }
    units = staged(
        docs.select(
            *(column.alias(name) for name, column in keys.items()),
            word_count(col("text")).alias("size"),
        )
        .groupBy(*keys, "size")
        .agg(F.sum("size").alias("mass"))
    )
    sources = staged(
        units.groupBy("source").agg(
            F.sum("mass").alias("source_size"), count("*").alias("units")
        )
    )
    max_source_units = sources.agg(F.max("units")).first()[0] or 0
    targets = _compute_source_targets(
        weight_fn(sources.select("source", "source_size")), share, max_copies
    )
    targets = lookup(
        targets, sources.select("source", "units"), ["source"], nulls_match=True
    )

    leaves = (
        lookup(units, targets, ["source"], nulls_match=True)
        .withColumn("rate", expr("if(size = 0, 0D, target / source_size)"))
        .withColumn("chance", expr("rate - floor(rate)"))
        .withColumn("ticket", xxhash64(lit(seed), *keys))
        .withColumn("node", expr(f"pmod(ticket, ceil(units / {fan_in}))"))
    )
    plan = _round_probabilities(leaves, max_source_units, fan_in).selectExpr(
        *keys,
        "size",
        "source_size",
        "target",
        "int(floor(rate) + round(chance)) as copies",
        "size * copies as taken",
    )
    return join_lookup(docs, plan, **keys)


def explode_copies(plan: DataFrame) -> DataFrame:
    """Repeat each row of the ``plan_mix`` output ``copies`` times, adding a zero-based ``copy_no``."""
    return plan.filter("copies > 0").withColumn(
        "copy_no", expr("explode(sequence(0, copies - 1))")
    )

"""Iterative graph algorithms over distinct, non-null ``(source, target)`` edges.

Neighbours are aggregated rather than collected into lists, so nodes of any degree are safe. Each
iteration is checkpointed to shared storage, so losing an executor costs at most one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import cached, release_checkpoints, written

_EDGES_PER_SHARD = 10_000
_LEVELS_PER_COMPACTION = 4


def _find_parents(oriented_edges: DataFrame, name: str) -> DataFrame:
    """Return each node that has smaller neighbours in column ``name``, with the smallest as its ``parent``."""
    return oriented_edges.groupBy(col("source").alias(name)).agg(
        F.min("target").alias("parent")
    )


def _large_star(oriented_edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's parent, if it has one."""
    with_parents = lookup(
        oriented_edges, _find_parents(oriented_edges, "target"), ["target"]
    )
    return with_parents.selectExpr(
        "source", "coalesce(parent, target) as target", "parent is not null as moved"
    )


def _small_star(oriented_edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        lookup(oriented_edges, _find_parents(oriented_edges, "source"), ["source"])
        .groupBy(
            expr("if(target = parent, source, target) as source"),
            expr("parent as target"),
        )
        .agg(expr("any(moved or target != parent) as moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its smallest node, and the component's ``size``.

    Edges are treated as undirected, and a self-loop only adds its node. Alternates the large-star and
    small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until no
    edge changes. Each iteration halves long chains and never increases the number of edges.
    """
    edges = edges.selectExpr(
        "greatest(source, target) as source", "least(source, target) as target"
    )
    edges = written(edges.distinct())
    oriented = edges.filter("source != target")
    changed = True
    while changed:
        obs, previous_edges = Observation(), oriented
        oriented = written(
            _small_star(_large_star(oriented))
            .observe(obs, count_if("moved").alias("moved"))
            .drop("moved")
        )
        changed = obs.get["moved"] > 0
        release_checkpoints(previous_edges)

    nodes = edges.selectExpr("explode(array(source, target)) as node").selectExpr(
        "node", "node as component"
    )
    members = (
        nodes.union(oriented).groupBy("node").agg(F.min("component").alias("component"))
    )
    leaf_counts = oriented.groupBy(col("target").alias("component")).agg(
        F.count("*").alias("leaves")
    )
    return lookup(members, leaf_counts, ["component"]).selectExpr(
        "node", "component", "zeroifnull(leaves) + 1 as size"
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score``, ``in_links`` and ``out_links``. The scores sum to 1.

    Dangling nodes (those without outgoing edges) distribute their score over all nodes. Edges are partitioned
    once, sharding those of high-degree nodes, and only scores are shuffled after that.
    """
    edges = written(edges)
    nodes = written(
        edges.selectExpr("stack(2, source, true, target, false) as (node, is_source)")
        .groupBy("node")
        .agg(
            expr("count_if(not is_source) as in_links"),
            expr("count_if(is_source) as out_links"),
        )
    )
    num_nodes = max(nodes.count(), 1)
    num_shards_sql = f"ceil(out_links / {_EDGES_PER_SHARD})"
    sharded_edges = lookup(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    ).selectExpr(
        "node", f"pmod(xxhash64(target), {num_shards_sql}) + 1 as shard", "target"
    )
    zero_inflows = nodes.selectExpr("node", "0D as inflow", "in_links", "out_links")

    scores = nodes.withColumn("score", lit(1 / num_nodes))
    with cached(sharded_edges.repartition("node", "shard")) as sharded_edges:
        for _ in range(iterations):
            dangling_mass = (
                scores.filter("out_links = 0")
                .selectExpr("zeroifnull(sum(score))")
                .scalar()
            )
            contributions = scores.filter("out_links > 0").selectExpr(
                "node",
                f"explode(sequence(1, {num_shards_sql})) as shard",
                "score / out_links as inflow",
            )
            inflows = sharded_edges.join(contributions, ["node", "shard"]).selectExpr(
                "target", "inflow", "0L", "0L"
            )
            score = (1 - damping) / num_nodes + damping * (
                col("inflow") + dangling_mass / num_nodes
            )
            previous_scores, scores = scores, written(
                zero_inflows.union(inflows)
                .groupBy("node")
                .agg(
                    *(
                        expr(f"sum({name}) as {name}")
                        for name in ("inflow", "in_links", "out_links")
                    )
                )
                .select("node", score.alias("score"), "in_links", "out_links")
            )
            release_checkpoints(previous_scores)
    return scores.select("node", "score", "in_links", "out_links")


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from the ``node`` column of ``origins``, excluding the origins themselves.

    ``hops`` is the shortest path length, and ``origin`` is the smallest origin at that distance.
    Uses a breadth-first search that checkpoints the edges to unvisited nodes every few levels to shrink later scans.
    """
    frontier = visited = (
        origins.select("node")
        .distinct()
        .selectExpr("node", "0 as hops", "node as origin")
    )
    empty_df = frontier.limit(0)
    levels = [empty_df]
    for hops in count(1):
        remaining_edges = lookup(
            edges, visited.selectExpr("node as target"), ["target"], "anti"
        )
        if hops % _LEVELS_PER_COMPACTION == 1:
            edges = remaining_edges = written(remaining_edges)
            visited = empty_df
        frontier = written(
            lookup(
                remaining_edges,
                frontier.selectExpr("node as source", "origin"),
                ["source"],
                "inner",
            )
            .groupBy("target")
            .agg(F.min("origin").alias("origin"))
            .selectExpr("target as node", f"{hops} as hops", "origin")
        )
        if frontier.isEmpty():
            break
        levels.append(frontier)
        visited = visited.union(frontier)
    return reduce(DataFrame.union, levels)

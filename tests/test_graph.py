"""Tests for graph algorithms against brute-force results on a long chain, a hub, a cycle and random edges."""

from collections import Counter
from itertools import pairwise
from pathlib import Path
from random import Random

import pytest

from clipshelf.operators import graph
from clipshelf.operators.lineage import get_checkpoint_dir
from tests.helpers import make_df, collect_tuples

EDGE_SCHEMA = "source bigint, target bigint"


@pytest.fixture(scope="module")
def edges() -> list[tuple[int, int]]:
    rng = Random(5)
    chain = pairwise(rng.sample(range(1000, 1200), 200))
    hub = [(500, leaf) for leaf in range(400, 440)]
    random_edges = {(rng.randrange(-20, 60), rng.randrange(-20, 60)) for _ in range(70)}
    return [
        *chain,
        *hub,
        (701, 702),
        (702, 703),
        (703, 701),
        (702, 701),
        (900, 900),
        *sorted(random_edges),
    ]


def test_connected_components_handles_long_chains(spark, edges):
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )
    assert (
        collect_tuples(graph.connected_components(make_df(spark, EDGE_SCHEMA, edges)))
        == expected
    )


def test_page_rank_matches_reference_with_sharded_hub(spark, edges, monkeypatch):
    monkeypatch.setattr(graph, "_EDGES_PER_SHARD", 3)
    out_degrees = Counter(source for source, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degrees[node]
        )
        previous_scores, scores = scores, dict.fromkeys(
            nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
        )
        for source, target in edges:
            scores[target] += 0.85 * previous_scores[source] / out_degrees[source]
    ranks_df = graph.page_rank(make_df(spark, EDGE_SCHEMA, edges), iterations=7)
    assert dict(collect_tuples(ranks_df, "node", "score")) == pytest.approx(
        scores, rel=1e-9
    )


def test_find_nearest_origins_prefers_shortest_path_then_lowest_origin_id(spark):
    edge_rows = [
        (1, 10),
        (2, 10),
        (1, 2),
        (10, 11),
        (11, 12),
        (12, 10),
        (3, 12),
        (12, 13),
        (20, 1),
        (13, 3),
    ]
    origins_df = make_df(spark, "node bigint", [(1,), (2,), (2,), (3,), (4,)])
    reachable_df = graph.find_nearest_origins(
        make_df(spark, EDGE_SCHEMA, edge_rows), origins_df
    )
    assert collect_tuples(reachable_df) == [
        (10, 1, 1),
        (11, 2, 1),
        (12, 1, 3),
        (13, 2, 3),
    ]


def test_find_nearest_origins_traverses_long_path_without_revisiting_nodes(spark):
    edge_rows = [
        edge
        for node in range(11)
        for edge in ((node, node + 1), (node + 1, node), (node + 1, node // 2))
    ]
    reachable_df = graph.find_nearest_origins(
        make_df(spark, EDGE_SCHEMA, set(edge_rows)),
        make_df(spark, "node bigint", [(0,)]),
    )
    assert collect_tuples(reachable_df) == [(node, node, 0) for node in range(1, 12)]


def test_page_rank_cleans_up_intermediate_checkpoints(spark, edges):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    assert not graph.page_rank(
        make_df(spark, EDGE_SCHEMA, edges), iterations=6
    ).isEmpty()
    assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 3

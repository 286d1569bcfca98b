"""Near-duplicate detection for embeddings using one HNSW index per shard.

Identical vectors are deduplicated first. The distinct vectors of each label are hash-partitioned into shards sized
to fit in one task. Each task builds a shard's graph, increases the beam width until probes generated at the
similarity threshold reach the target recall, and serializes the shard into blocks.

Every pair of shards within a label is then compared once, and each shard is compared with itself. A task loads one
graph (the host shard) and streams the blocks of its query (guest) shards against it. Recall is checked again for
each block by comparing a sample of real queries with a brute-force search. Tasks return link counts and a spanning
forest for the linked vectors rather than every matching pair.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    first,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

from clipshelf.llm.arrays import lengths_to_offsets
from clipshelf.llm.frames import join_lookup, digest128, staged
from clipshelf.llm.hnsw import DEGREE, layer_sizes
from clipshelf.llm.vector_links import (
    Queries,
    Shard,
    LinkAccumulator,
    tune_beam_width,
    build_shard,
    generate_boundary_probes,
    find_links,
    normalize_vectors,
)
from clipshelf.operators.graph import connected_components
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import release_checkpoints

_SHARD_BYTES = 64 << 20
_BLOCK_BYTES = 1 << 20
# In memory, a node stores each vector component as both float64 and float32, plus its neighbours, keys and counts.
_COMPONENT_BYTES = 12
_NODE_BYTES = 8 * DEGREE + 64
_QUERY_SHARDS_PER_TASK = 4
_AUDIT_INTERVAL = 32

_MEMBER_COLUMNS = ["digest", "node", "copies", "vector"]
_BLOCK_SCHEMA = "space long, shards long, shard long, start long, members binary, graph binary, beam long, recall double"
_SEARCH_RESULT_SCHEMA = "space long, shard long, beam long, recall double, digest binary, source long, target long, n_links long"


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: Iterable[dict], column: str) -> pa.Table:
    return pa.concat_tables(
        pa.ipc.open_stream(block[column]).read_all() for block in blocks
    )


def _to_scaled_vectors(members: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, each scaled by a power of two so its squared norm cannot overflow or underflow."""
    vectors = (
        members["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(members), -1)
        .astype(np.float64)
    )
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )


def _graph_to_table(shard: Shard) -> pa.Table:
    """Return one row per node with its ``pocket`` and its neighbours across all layers."""
    nodes = np.concatenate([np.arange(len(layer)) for layer in shard.layers])
    adjacency = np.concatenate(shard.layers)[np.argsort(nodes, kind="stable")]
    neighbours = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(nodes)) * adjacency.shape[1], adjacency.ravel()
    )
    return pa.table({"pocket": shard.pockets, "neighbours": neighbours})


def _load_shard(members: pa.Table, graph: pa.Table, threshold: float) -> Shard:
    vectors = _to_scaled_vectors(members)
    neighbours = graph["neighbours"].combine_chunks()
    adjacency = neighbours.flatten().to_numpy().reshape(-1, 2 * DEGREE)
    node_offsets = (
        lengths_to_offsets(neighbours.value_lengths().to_numpy()) // adjacency.shape[1]
    )
    layers = [
        adjacency[node_offsets[:size] + level]
        for level, size in enumerate(layer_sizes(len(members)))
    ]
    return Shard(
        vectors,
        normalize_vectors(vectors),
        layers,
        graph["pocket"].to_numpy(),
        threshold,
    )


def _index_shard(
    table: pa.Table, threshold: float, beam: int, recall: float
) -> pa.Table:
    """Build, tune and serialize one shard's index into blocks. Sorting by digest randomizes the insertion order."""
    members = table.select(_MEMBER_COLUMNS).sort_by("digest")
    shard = build_shard(_to_scaled_vectors(members), threshold)
    beam, measured_recall = tune_beam_width(
        shard, generate_boundary_probes(shard), beam, recall
    )

    header = {name: table[name][0].as_py() for name in ("space", "shards", "shard")} | {
        "beam": beam,
        "recall": measured_recall,
    }
    payloads = {"members": members, "graph": _graph_to_table(shard)}
    rows_per_block = _BLOCK_BYTES * len(members) // members.nbytes + 1
    blocks = [
        header
        | {"start": start}
        | {
            name: _serialize_table(payload.slice(start, rows_per_block))
            for name, payload in payloads.items()
        }
        for start in range(0, len(members), rows_per_block)
    ]
    return pa.Table.from_pylist(blocks)


def _route_blocks(blocks_df: DataFrame) -> DataFrame:
    """Replicate blocks to the tasks that need them, keyed by ``host`` shard and ``shift`` (a batch of query shards).

    The shards of a space form a ring in which each shard queries itself and the following half of the ring. This
    balances the number of query shards per host. Query blocks are shuffled without their graph.
    """
    host_blocks_df = blocks_df.selectExpr(
        "*",
        "shard as host",
        f"explode(sequence(0, shards div 2 div {_QUERY_SHARDS_PER_TASK})) as shift",
        "false as is_guest",
    )
    query_blocks_df = (
        blocks_df.drop("graph")
        .selectExpr(
            "*",
            "explode(sequence(0, (shards - int(2 * shard >= shards)) div 2)) as step",
        )
        .selectExpr(
            "*",
            "(shard + step) % shards as host",
            f"step div {_QUERY_SHARDS_PER_TASK} as shift",
            "true as is_guest",
        )
    )
    return host_blocks_df.unionByName(
        query_blocks_df.drop("step"), allowMissingColumns=True
    )


def _build_result_batches(
    audit: dict, members: pa.Table, targets: np.ndarray, n_links: np.ndarray
) -> list[pa.RecordBatch]:
    """Return linked members with their spanning forest edges. The first row is always included to report the audit."""
    link_columns = {
        "digest": members["digest"],
        "source": members["node"],
        "target": targets,
        "n_links": n_links,
    }
    results = pa.table(
        {name: np.full(len(members), value) for name, value in audit.items()}
        | link_columns
    )
    return results.take(np.union1d([0], np.flatnonzero(n_links))).to_batches()


def _query_shard(
    host_blocks: list[dict],
    query_blocks: Iterable[dict],
    threshold: float,
    recall: float,
) -> Iterator[pa.RecordBatch]:
    """Search the host shard's graph with each query block, counting every link for both of its endpoints."""
    host = host_blocks[0]
    members = _deserialize_blocks(host_blocks, "members")
    shard = _load_shard(members, _deserialize_blocks(host_blocks, "graph"), threshold)
    node_ids = members["node"].to_numpy()
    accumulator = LinkAccumulator(members["copies"].to_numpy())
    audit = {name: host[name] for name in ("space", "shard", "beam", "recall")}
    for block in query_blocks:
        query_members = _deserialize_blocks([block], "members")
        offset = block["start"] if block["shard"] == host["shard"] else len(members)
        queries = Queries(
            _to_scaled_vectors(query_members), offset + np.arange(len(query_members))
        )
        sample = Queries(*(field[::_AUDIT_INTERVAL] for field in queries))
        beam, measured_recall = tune_beam_width(shard, sample, host["beam"], recall)
        n_links, matches = accumulator.add(
            find_links(shard, queries, beam), query_members["copies"].to_numpy()
        )
        targets = np.where(
            matches >= 0, node_ids[matches], query_members["node"].to_numpy()
        )
        yield from _build_result_batches(
            audit | {"beam": beam, "recall": measured_recall},
            query_members,
            targets,
            n_links,
        )
    yield from _build_result_batches(
        audit, members, node_ids[accumulator.roots], accumulator.n_links
    )


def _search_partition(
    batches: Iterator[pa.RecordBatch], threshold: float, recall: float
) -> Iterator[pa.RecordBatch]:
    """Search one partition of ``_route_blocks`` output, sorted so that each host's blocks precede its query blocks.

    An empty shard has no blocks, so queries routed to it produce no results.
    """
    blocks = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for _, task_blocks in groupby(blocks, itemgetter("space", "host", "shift")):
        host_blocks = []
        for is_query, block_group in groupby(task_blocks, itemgetter("is_guest")):
            if not is_query:
                host_blocks = list(block_group)
            elif host_blocks:
                yield from _query_shard(host_blocks, block_group, threshold, recall)


def _search_shards(
    sharded_df: DataFrame, threshold: float, beam: int, recall: float
) -> DataFrame:
    """Index and cross-search the shards of each space. Return ``_SEARCH_RESULT_SCHEMA`` rows keyed by host shard."""
    # Graph work is CPU-heavy relative to its input size, so these partitions must not be coalesced by size.
    num_partitions = int(
        sharded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = staged(
        sharded_df.repartition(num_partitions, "space", "shard")
        .groupBy("space", "shard")
        .applyInArrow(
            lambda table: _index_shard(table, threshold, beam, recall), _BLOCK_SCHEMA
        )
    )
    search_results_df = staged(
        _route_blocks(blocks_df)
        .repartition(num_partitions, "space", "host", "shift")
        .sortWithinPartitions("space", "host", "shift", "is_guest", "shard", "start")
        .mapInArrow(
            lambda batches: _search_partition(batches, threshold, recall),
            _SEARCH_RESULT_SCHEMA,
        )
    )
    release_checkpoints(blocks_df)
    return search_results_df


def _vector_digest() -> Column:
    """Return a digest of the label and embedding, or null if the row is not eligible for linking."""
    is_valid = expr(
        """vec_id is not null and label is not null and exists(embedding, x -> x != 0)
        and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"""
    )
    return when(is_valid, digest128(to_json(struct("label", "embedding"))))


def _assign_shards(distinct_df: DataFrame, shard_size: int | None) -> DataFrame:
    """Replace each ``kind`` (label and dimension) with a ``space`` id, and hash-partition each space into ``shards``."""
    capacity = shard_size or _SHARD_BYTES / (
        _COMPONENT_BYTES * col("kind.length") + _NODE_BYTES
    )
    spaces_df = distinct_df.groupBy("kind").agg(
        ceil(count("*") / capacity).alias("shards")
    )
    spaces_df = staged(spaces_df.withColumn("space", monotonically_increasing_id()))
    return (
        lookup(distinct_df, spaces_df, ["kind"])
        .drop("kind")
        .withColumn("shard", expr("pmod(xxhash64(digest), shards)"))
    )


def dedup_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    *,
    recall: float = 0.99,
    beam: int = 16,
    shard_size: int | None = None,
) -> DataFrame:
    """Find near duplicates among rows with a bigint ``vec_id``, an ``embedding`` and a ``label``.

    Two rows are linked if they have the same label and their double-precision cosine similarity is at least
    ``threshold``. There are no false positives, and recall audits tune the search to the target ``recall``. Adds
    ``n_links``, the number of other rows linked directly; ``component_id``, the lowest id in the connected
    component; ``kept``, true for that id; and the maximum ``beam`` and minimum ``audit_recall`` over the searches
    in the row's shard. Audits exclude self-matches.

    A shard holds about ``shard_size`` distinct vectors. The default is as many as fit in 64 MB with their graph:
    70,000 at 64 dimensions. Every shard is queried, so the cost is quadratic in the number of shards per label.

    A row is never linked if its label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. A row with a null id is also never linked; it has a null component and is kept. Vectors of
    different dimensions are never linked. Rows that share an id count as separate rows in the same component.
    """
    if (
        not 0 < threshold <= 1
        or beam < 1
        or (shard_size is not None and shard_size < 1)
    ):
        raise ValueError(
            "needs a threshold above 0 and at most 1, and a beam and shard_size of at least 1"
        )
    join_keys = {"vec_id": col("vec_id").cast("long"), "digest": _vector_digest()}
    columns = join_keys | {
        "kind": expr("struct(label, array_size(embedding) as length)"),
        "vector": col("embedding"),
    }
    keyed_df = staged(
        vectors_df.select(*(column.alias(name) for name, column in columns.items()))
    )
    distinct_df = staged(
        keyed_df.filter("digest is not null")
        .groupBy("digest", "kind")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
    )
    sharded_df = _assign_shards(distinct_df, shard_size)
    search_results_df = _search_shards(sharded_df, threshold, beam, recall)

    duplicate_edges_df = lookup(
        keyed_df, distinct_df.select("digest", "node"), ["digest"], "inner"
    ).select("vec_id", "node")
    edges_df = (
        search_results_df.select("source", "target")
        .union(duplicate_edges_df)
        .filter("source != target")
    )
    components_df = connected_components(edges_df).selectExpr(
        "node as vec_id", "component"
    )
    link_counts_df = search_results_df.groupBy("digest").agg(
        F.sum("n_links").alias("found")
    )
    audits_df = search_results_df.groupBy("space", "shard").agg(
        F.max("beam").alias("beam"), F.min("recall").alias("recall")
    )
    vector_stats_df = lookup(
        lookup(sharded_df.drop("vector"), audits_df, ["space", "shard"]),
        link_counts_df,
        ["digest"],
    )
    results_df = lookup(
        lookup(keyed_df.select(*join_keys).distinct(), vector_stats_df, ["digest"]),
        components_df,
        ["vec_id"],
    ).selectExpr(
        *join_keys,
        "zeroifnull(found) + zeroifnull(copies - 1) as n_links",
        "coalesce(component, vec_id) as component_id",
        "component_id <=> vec_id as kept",
        "int(beam) as beam",
        "recall as audit_recall",
    )
    return join_lookup(vectors_df, results_df, **join_keys)

"""Near-duplicate document clustering using an exact prefix-tree similarity join on word shingles.

Candidates come from prefix filtering: two similar sets must share one of their rarest tokens, so each set is
shuffled to the groups of its prefix tokens. Tokens with the same anchor (the most typical set containing them) form
one group, so a cluster of near duplicates is compared once rather than once per token. Each group is self-joined
with a prefix tree, producing a spanning forest.

A group too large for one task is joined in two passes. First, overlapping chunks are self-joined, which connects
most of a cluster in linear time. Then the sets outside the group's largest component are joined against the chunks
that pass the size filter. Most of those sets have too many unique shingles to pass it for any chunk.

Counting links cannot skip any pair, so each chunk is then joined with every chunk that passes the size filter. Two
sets may share several groups; their link is counted only in the group of their rarest common token. Tasks emit
counts, never pairs.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    monotonically_increasing_id,
)

from clipshelf.llm.arrays import lengths_to_offsets, find, union_sets
from clipshelf.llm.frames import join_lookup, digest128, pack_rows, staged
from clipshelf.llm.prefix_tree import Links, find_links
from clipshelf.llm.shingles import build_ordered_sets
from clipshelf.operators.graph import connected_components
from clipshelf.operators.joins import lookup
from clipshelf.operators.ordered import running_totals_by_order
from clipshelf.operators.picks import first_per_key

_CHUNK_TOKENS = 250_000

# Fixed cost of each set in a task, measured in tokens. This also bounds the number of sets per chunk.
_SET_OVERHEAD = 500

_EDGE_SCHEMA = "source long, target long"


def _ceil_fraction_sql(size_expr: str, fraction: Fraction) -> str:
    """Return SQL for ``ceil(size_expr * fraction)`` using exact integer arithmetic."""
    return f"(({size_expr} * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator})"


def _build_candidate_groups(
    candidates_df: DataFrame,
    threshold: Fraction,
    chunk_tokens: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the ``member`` sets of each ``anchor`` group, with their ``node`` and the group's number of ``chunks``.

    The smaller set of a pair must match a larger fraction of its tokens, so the first common token occurs early in
    its prefix. Tokens that are not early in any set form no group. A set's ``typicality`` increases with the
    frequency of its rarest shingles. Its ``reach`` is the size of the largest set it could match using its tokens
    from the group's first token onward. ``extra_aggs`` aggregate over each ``token`` that assigns it to the group.
    """
    member_cols = ("member", "node", "n_shingles")
    prefixes_df = (
        candidates_df.selectExpr(
            "*",
            f"size(tokens) - int({_ceil_fraction_sql('n_shingles', threshold)}) + 1 as length",
        )
        .selectExpr(
            *member_cols,
            f"size(tokens) + {_SET_OVERHEAD} as load",
            f"size(tokens) - {_ceil_fraction_sql('n_shingles', 2 * threshold / (1 + threshold))} as last_early",
            "slice(tokens, 1, length) as prefix",
            "aggregate(prefix, 0D, (total, token) -> total + token) as levels",
            "levels / (n_shingles - size(tokens) + length) as typicality",
        )
        .selectExpr(
            *member_cols,
            "load",
            "last_early",
            "typicality",
            "posexplode(prefix) as (position, token)",
        )
    )
    anchors_df = (
        prefixes_df.groupBy("token")
        .agg(
            expr("max(struct(typicality, member)).member as anchor"),
            expr("count(*) > 1 and any(position <= last_early) as is_meeting"),
        )
        .filter("is_meeting")
    )
    anchored_df = lookup(prefixes_df, anchors_df, ["token"], "inner")
    overlap_numerator = threshold.numerator
    overlap_denominator = threshold.numerator + threshold.denominator
    max_match_size = expr(
        f"max((load - {_SET_OVERHEAD}L - position) * {overlap_denominator} div {overlap_numerator} - n_shingles) as reach"
    )
    members_df = staged(
        anchored_df.groupBy("anchor", *member_cols, "load").agg(
            max_match_size, *extra_aggs
        )
    )
    num_chunks = expr(
        f"int(least(ceil(sum(load) / {chunk_tokens}), count(*) div 2)) as chunks"
    )
    return lookup(members_df, members_df.groupBy("anchor").agg(num_chunks), ["anchor"])


def _iter_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per ``tile`` from input batches sorted by that column."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            tile_ids = batch["tile"].to_numpy()
            for start, end in pairwise(
                [0, *(np.flatnonzero(tile_ids[1:] != tile_ids[:-1]) + 1), len(tile_ids)]
            ):
                yield tile_ids[start], batch[start:end]

    for _, tile_slices in groupby(iter_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in tile_slices])


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value."""
    _, first_indices, inverse = np.unique(
        values, return_index=True, return_inverse=True
    )
    return first_indices[inverse]


def _find_tile_links(
    tile: pa.RecordBatch, roots: np.ndarray, threshold: Fraction
) -> Iterator[Links]:
    tokens = tile["tokens"].flatten().to_numpy()
    offsets = lengths_to_offsets(tile["tokens"].value_lengths().to_numpy())
    stored, probes = (
        np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
        for role in ("stored", "probes")
    )
    return find_links(
        tokens, offsets, tile["n_shingles"].to_numpy(), stored, probes, roots, threshold
    )


def _spanning_edges(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Return a spanning forest with the same connectivity as the links between a tile's probe and stored sets."""
    nodes = tile["node"].to_numpy()
    roots = _first_occurrence_indices(nodes)
    initial_roots = np.unique(roots)
    for stored, probes, _ in _find_tile_links(tile, roots, threshold):
        union_sets(roots, probes, np.full(len(probes), stored))
    merged = initial_roots[roots[initial_roots] != initial_roots]
    return pa.record_batch({"source": nodes[merged], "target": nodes[roots[merged]]})


def _count_tile_links(tile: pa.RecordBatch, threshold: Fraction) -> pa.RecordBatch:
    """Count the documents linked to each probe set, using only links whose rarest common token is in this group."""
    members = tile["member"].to_numpy()
    copies = tile["copies"].to_numpy()
    group_tokens = np.unique(tile["group_tokens"].flatten().to_numpy())
    link_counts = np.zeros(len(tile), np.int64)
    for stored, probes, rarest_tokens in _find_tile_links(
        tile, _first_occurrence_indices(members), threshold
    ):
        in_group, _ = find(group_tokens, rarest_tokens)
        link_counts[probes[in_group]] += copies[stored]
    return pa.record_batch({"member": members, "partners": link_counts}).filter(
        link_counts > 0
    )


def _join_tiles(
    assignments_df: DataFrame,
    candidates_df: DataFrame,
    threshold: Fraction,
    join_fn: Callable[[pa.RecordBatch, Fraction], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Attach the shingle set to each tile assignment, then apply ``join_fn`` to one tile at a time."""
    sets_df = candidates_df.select("member", "n_shingles", "copies", "tokens")
    tiled_df = (
        lookup(assignments_df, sets_df, ["member"], "inner")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiled_df.mapInArrow(
        lambda batches: (join_fn(tile, threshold) for tile in _iter_tiles(batches)),
        schema,
    )


def _assign_intra_chunk_tiles(groups_df: DataFrame) -> DataFrame:
    """Hash each member into up to two chunks of its group so that chunks overlap. Assign the anchor to every chunk."""
    chunk_ids_sql = "array_distinct(transform(array(1, 2), draw -> int(pmod(xxhash64(draw, member), chunks))))"
    return groups_df.selectExpr(
        "*",
        f"explode(if(member = anchor, sequence(0, chunks - 1), {chunk_ids_sql})) as chunk",
    ).selectExpr(
        "xxhash64(anchor, chunk) as tile",
        "member",
        "node",
        "true as stored",
        "true as probes",
    )


def _select_unmerged_candidates(groups_df: DataFrame) -> DataFrame:
    """Return the members of multi-component groups as ``stored`` rows, plus probe rows for the unmerged members.

    A member is a probe if it is outside the largest component and passes the size filter. ``node`` is a component id.
    """
    unmerged_groups_df = (
        groups_df.groupBy("anchor", "node")
        .agg(F.sum("load").alias("load"), F.min("n_shingles").alias("smallest"))
        .groupBy("anchor")
        .agg(
            expr("max(struct(load, node)).node as main"),
            F.min("smallest").alias("smallest"),
            count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    roles = expr(
        "explode(if(node = main or reach < smallest, array(true), array(true, false))) as stored"
    )
    return lookup(groups_df, unmerged_groups_df, ["anchor"], "inner").select(
        *groups_df.columns, roles
    )


def _assign_cross_chunk_tiles(
    members_df: DataFrame, chunk_tokens: int, passthrough_col: str
) -> DataFrame:
    """Chunk each group's probes by ``reach`` and ``stored`` sets by size, and assign a tile to each compatible pair."""
    members_df = running_totals_by_order(
        members_df,
        ["anchor", "stored"],
        [expr("if(stored, n_shingles, reach)"), "member"],
        ["load"],
    )
    members_df = staged(
        members_df.withColumn("chunk", expr(f"load_before div {chunk_tokens}"))
    )

    chunk_key = ["anchor", "stored", "chunk"]
    chunks_df = members_df.groupBy(*chunk_key).agg(
        F.min("n_shingles").alias("smallest"), F.max("reach").alias("reach")
    )
    tiles_df = (
        chunks_df.filter("stored")
        .alias("tree")
        .join(chunks_df.filter("not stored").alias("probing"), "anchor")
        .filter("tree.smallest <= probing.reach and probing.smallest <= tree.reach")
        .selectExpr(
            "anchor",
            "xxhash64(anchor, tree.chunk, probing.chunk) as tile",
            "stack(2, true, tree.chunk, false, probing.chunk) as (stored, chunk)",
        )
    )
    return members_df.join(tiles_df, chunk_key).selectExpr(
        "tile", "member", passthrough_col, "stored", "not stored as probes"
    )


def _exact_duplicate_edges(
    linkable_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return edges from each ``node`` to its set's ``leader`` in the block, and from each leader to the set's candidate."""
    targets_df = candidates_df.selectExpr("set_digest", "node as target")
    leaders_df = lookup(linkable_df.filter("node = leader"), targets_df, ["set_digest"])
    return linkable_df.select("node", "leader").union(
        leaders_df.select("node", "target")
    )


def _relabel_by_component(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each ``node`` with the lowest node id in its connected component."""
    joined_df = lookup(df, components_df.select("node", "component"), ["node"])
    return joined_df.withColumn("node", coalesce("component", "node")).drop("component")


def _count_links(
    candidates_df: DataFrame, threshold: Fraction, chunk_tokens: int
) -> DataFrame:
    """Return ``n_links`` per ``set_digest``: the number of other documents with the same set or a linked set."""
    groups_df = _build_candidate_groups(
        candidates_df,
        threshold,
        chunk_tokens,
        collect_list("token").alias("group_tokens"),
    )
    stored_and_probes_df = groups_df.selectExpr(
        "*", "explode(array(true, false)) as stored"
    )
    assignments_df = _assign_cross_chunk_tiles(
        stored_and_probes_df, chunk_tokens, "group_tokens"
    )
    tile_counts_df = _join_tiles(
        assignments_df,
        candidates_df,
        threshold,
        _count_tile_links,
        "member long, partners long",
    )
    totals_df = lookup(
        candidates_df,
        tile_counts_df.groupBy("member").agg(F.sum("partners").alias("partners")),
        ["member"],
    )
    return totals_df.selectExpr(
        "set_digest", "zeroifnull(partners) + copies - 1 as n_links"
    )


def _compute_components(
    docs_df: DataFrame,
    width: int,
    threshold: float,
    chunk_tokens: int,
    count_links: bool = False,
) -> DataFrame:
    """Return each distinct ``doc_id`` and ``text_digest`` with the columns that ``with_jaccard_components`` adds."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "needs a width of at least 1, and a threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    sets_df = staged(build_ordered_sets(docs_df, width, exact_threshold))
    linkable_df = sets_df.filter("leader is not null").withColumnRenamed(
        "doc_id", "node"
    )
    distinct_df = first_per_key(
        linkable_df.drop("text_digest", "leader"),
        ["set_digest"],
        ["node"],
        copies=count("*"),
    )
    candidates_df = staged(
        distinct_df.withColumn("member", monotonically_increasing_id())
    )

    groups_df = staged(
        _build_candidate_groups(candidates_df, exact_threshold, chunk_tokens)
    )
    edges_df = _join_tiles(
        _assign_intra_chunk_tiles(groups_df),
        candidates_df,
        exact_threshold,
        _spanning_edges,
        _EDGE_SCHEMA,
    )
    edges_df = edges_df.union(
        _exact_duplicate_edges(linkable_df, candidates_df)
    ).filter("source != target")
    components_df = staged(connected_components(edges_df).drop("size"))
    labeled_df = _relabel_by_component(
        sets_df.drop("leader", "tokens").withColumn("node", col("doc_id")),
        components_df,
    )

    large_groups_df = groups_df.filter("chunks > 1")
    if not large_groups_df.isEmpty():
        assignments_df = _assign_cross_chunk_tiles(
            _select_unmerged_candidates(
                _relabel_by_component(large_groups_df, components_df)
            ),
            chunk_tokens,
            "node",
        )
        labeled_df = _relabel_by_component(
            labeled_df,
            connected_components(
                _join_tiles(
                    assignments_df,
                    candidates_df,
                    exact_threshold,
                    _spanning_edges,
                    _EDGE_SCHEMA,
                )
            ),
        )
    if count_links:
        labeled_df = lookup(
            labeled_df,
            _count_links(candidates_df, exact_threshold, chunk_tokens),
            ["set_digest"],
        )
        labeled_df = labeled_df.withColumn(
            "n_links", expr("if(doc_id is null, 0L, zeroifnull(n_links))")
        )
    return labeled_df.withColumnRenamed("node", "component_id").drop("set_digest")


def with_jaccard_components(
    docs_df: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_tokens: int = _CHUNK_TOKENS,
    *,
    count_links: bool = False,
) -> DataFrame:
    """Add each document's ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in its connected component.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A document's set consists of its distinct
    shingles of ``width`` words, or its whole word sequence if that is shorter. Two documents are linked if the
    Jaccard similarity of their sets, computed over 56-bit hashes, is at least ``threshold``. There are no false
    negatives. Each task holds a small multiple of ``chunk_tokens`` shingles; this setting does not affect the result.

    ``count_links`` also adds ``n_links``, the exact number of other documents linked directly. Its run time is
    quadratic in the number of distinct texts in a cluster, but per-task memory stays bounded.

    A document whose text is null or has no words is never linked. A row with a null id is also never linked, and
    its component is null. Rows that share an id are treated as one document with the links of all their texts; for
    ``n_links``, each distinct (id, text) pair counts as a document.
    """
    components_df = _compute_components(
        docs_df, width, threshold, chunk_tokens, count_links
    )
    return join_lookup(
        docs_df, components_df, doc_id=col("doc_id"), text_digest=digest128("text")
    )


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per component of ``with_jaccard_components``, plus all rows with a null id.

    The retained row has the lowest id in its component, with ties broken by the lowest text.
    """
    representatives_df = (
        _compute_components(docs_df, width, threshold, _CHUNK_TOKENS)
        .filter("doc_id <=> component_id")
        .select("doc_id")
    )
    ids_df = docs_df.groupBy("doc_id").agg(expr("count(doc_id) > 1 as is_shared"))
    ids_df = staged(
        lookup(ids_df, representatives_df, ["doc_id"], "semi", nulls_match=True)
    )
    retained_df = lookup(
        pack_rows(docs_df, [], doc_id=col("doc_id")),
        ids_df,
        ["doc_id"],
        "inner",
        nulls_match=True,
    )
    first_per_id_df = first_per_key(
        retained_df.filter("is_shared"), ["doc_id"], ["row.text"]
    )
    return (
        retained_df.filter("not is_shared").unionByName(first_per_id_df).select("row.*")
    )

"""Exact and near-duplicate line removal using a deletion-neighbourhood join built from native Spark functions.

A variant of a line is the line with ``max_edits`` gaps, each of which deletes zero or one character. Two lines
are within the edit distance threshold if and only if they share a variant. Because a variant encodes its gap
positions, all lines that share it are within the threshold of each other, so each only needs to be compared with
the earliest one, regardless of group size.

Variants are generated coarse to fine, pruning those that cannot match before they are expanded: a line must first
share a segment with another line, then everything outside a window, and finally the variant itself.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    inline,
    isnull,
    lit,
    ltrim,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from clipshelf.llm.frames import join_lookup, digest128, let, staged
from clipshelf.operators.joins import lookup
from clipshelf.operators.lineage import release_checkpoints

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]


def _document_keys() -> dict[str, Column]:
    return {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}


def _split_lines() -> Column:
    return split("text", "\n")


def _line_position() -> Column:
    """Return a sortable struct of a line's position in the corpus; earlier lines sort first."""
    return struct(
        isnull("doc_id").alias("unnamed"), *_DOCUMENT_KEY_COLUMNS, "line_no"
    ).alias("place")


def _is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ltrim(text, lit(" \t\n\v\f\r")) == ""


def _segment_keys(line: Column, length: Column, max_edits: int) -> Column:
    """Return blocking keys such that any two lines within ``max_edits`` share at least one.

    At least one of the shorter line's ``max_edits + 1`` segments is unedited, and the edits before and
    after it bound its shift in the longer line (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    keys = []
    for length_diff in range(num_segments):
        shorter_length = length - length_diff
        bounds = [
            floor(shorter_length.cast("long") * i / num_segments).cast("int")
            for i in range(num_segments + 1)
        ]
        for i in range(num_segments):
            edits_after = max_edits - i
            for shift in range(
                max(-i, length_diff - edits_after),
                min(i, length_diff + edits_after) + 1,
            ):
                segment = substring(
                    line, bounds[i] + shift + 1, bounds[i + 1] - bounds[i]
                )
                keys.append(xxhash64(shorter_length, lit(i), segment))
    return array(*keys)


def _first_occurrences(docs: DataFrame, max_edits: int) -> DataFrame:
    """Return the earliest position (``place``) and blocking keys (``segments``) of each distinct non-blank line."""
    lines = docs.select(
        *_DOCUMENT_KEY_COLUMNS, posexplode(_split_lines()).alias("line_no", "line")
    )
    return (
        lines.filter(~_is_blank(col("line")))
        .withColumn("length", F.length("line"))
        .select(
            digest128("line").alias("digest"),
            _line_position(),
            _segment_keys(col("line"), col("length"), max_edits).alias("segments"),
        )
        .groupBy("digest")
        .agg(F.min("place").alias("place"), first("segments").alias("segments"))
        .drop("digest")
    )


def _group_by_document(positions: DataFrame, output_col: str) -> DataFrame:
    """Collect the line numbers of the given positions into one sorted array per document."""
    keys = [col("place")[key].alias(key) for key in _DOCUMENT_KEY_COLUMNS]
    return positions.groupBy(*keys).agg(
        sort_array(collect_list("place.line_no")).alias(output_col)
    )


def _filter_shared_keys(df: DataFrame) -> DataFrame:
    """Keep the rows whose ``key`` is shared with at least one other line."""
    line_id = xxhash64("place")
    shared_keys = (
        df.groupBy("key")
        .agg((F.min(line_id) != F.max(line_id)).alias("shared"))
        .filter("shared")
    )
    return lookup(df, shared_keys.select("key"), ["key"], "semi")


def _find_candidate_lines(docs: DataFrame, first_lines: DataFrame) -> DataFrame:
    """Return the ``place`` and text of each distinct ``line`` that shares a segment with another line."""
    positions = (
        _filter_shared_keys(
            first_lines.select("place", explode("segments").alias("key"))
        )
        .select("place")
        .distinct()
    )
    line_nos_by_doc = staged(_group_by_document(positions, "line_nos"))
    candidate_lines = let(
        _split_lines(),
        lambda lines: transform("line_nos", lambda i: struct(i, lines[i])),
    )
    return (
        lookup(docs, line_nos_by_doc, _DOCUMENT_KEY_COLUMNS, "inner", nulls_match=True)
        .select(
            *_DOCUMENT_KEY_COLUMNS, inline(candidate_lines).alias("line_no", "line")
        )
        .select(_line_position(), "line")
        .distinct()
    )


def _expand_deletions(partial_variants: DataFrame) -> DataFrame:
    """Branch on whether the next gap deletes a character. ``key`` hashes the processed text; ``rest`` is the remainder."""
    return partial_variants.selectExpr(
        "place", "key", "rest", "explode(sequence(0, least(length(rest), 1))) as cut"
    )


def _expand_windows(partial_variants: DataFrame) -> DataFrame:
    """Emit one row per window of ``rest``, hashing the text outside it. Square-root widths keep the cost subquadratic."""
    return (
        partial_variants.selectExpr("*", "length(rest) - cut as length")
        .selectExpr("*", "int(sqrt(length)) + 1 as width")
        .selectExpr("*", "explode(sequence(0, length, width)) as start")
        .selectExpr(
            "place",
            "xxhash64(key, length, left(rest, start), substr(rest, start + width + cut + 1)) as key",
            "substr(rest, start + 1, width + cut) as rest",
            "cut",
        )
    )


def _expand_gap_positions(partial_variants: DataFrame) -> DataFrame:
    """Emit one row for each possible position of the next gap in ``rest``."""
    return partial_variants.selectExpr(
        "*", "explode(sequence(0, length(rest) - cut)) as gap"
    ).selectExpr(
        "place",
        "xxhash64(key, left(rest, gap)) as key",
        "substr(rest, gap + cut + 1) as rest",
    )


def _generate_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the hashed ``key`` of every variant that could be shared with another line."""
    partial_variants = lines.selectExpr("place", "0L as key", "line as rest")
    for _ in range(max_edits - 1):
        partial_variants = _expand_gap_positions(_expand_deletions(partial_variants))
    windows = staged(
        _filter_shared_keys(_expand_windows(_expand_deletions(partial_variants)))
    )
    return _expand_gap_positions(windows).selectExpr(
        "place", "xxhash64(key, rest) as key"
    )


def _common_affix_length_sql(side: str, limit: str) -> str:
    """Build SQL for the common prefix or suffix length of ``line`` and ``other``, capped at ``limit``."""
    return f"""aggregate(
        transform(sequence(29, 0), bit -> shiftleft(1, bit)), 0,
        (n, step) -> if(n + step <= {limit} and {side}(line, n + step) = {side}(other, n + step), n + step, n)
    )"""


def _verify_pairs(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Keep the pairs within ``max_edits``.

    Common prefixes and suffixes are trimmed first because they do not affect the distance and are costly to align.
    """
    trimmed_exprs = (
        f"substr({name}, head + 1, length({name}) - head - tail)"
        for name in ("line", "other")
    )
    return (
        pairs.selectExpr("*", "least(length(line), length(other)) as shorter")
        .selectExpr("*", f"{_common_affix_length_sql('left', 'shorter')} as head")
        .selectExpr(
            "*", f"{_common_affix_length_sql('right', 'shorter - head')} as tail"
        )
        .filter(f"levenshtein({', '.join(trimmed_exprs)}, {max_edits}) >= 0")
    )


def _find_near_duplicates(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each distinct line that is within ``max_edits`` of an earlier line."""
    variants = _generate_variants(lines, max_edits)
    earliest = variants.groupBy("key").agg(F.min("place").alias("earlier"))
    pairs = (
        lookup(variants, earliest, ["key"], "inner")
        .filter("earlier < place")
        .select("place", "earlier")
        .distinct()
    )
    pairs = lookup(
        lookup(pairs, lines, ["place"]), lines.toDF("earlier", "other"), ["earlier"]
    )
    return _verify_pairs(pairs, max_edits).select("place").distinct()


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove each line of ``text`` that is within ``max_edits`` of an earlier line anywhere in the corpus.

    Lines are split on line feeds, and an edit inserts, deletes or substitutes one code point. Lines are ordered by
    ``doc_id``, then line number; an earlier line counts even if it is itself removed. Each edit beyond the first
    multiplies a line's variant count by its length. Adds the zero-based line numbers as ``kept_lines`` and
    ``removed_lines``.

    Blank lines are always retained and appear in neither list, so null or blank text is unchanged. Null ids sort last.
    Different texts with the same id are ordered by hash; rows with the same id and text get the same result.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    keyed_docs = docs.select(
        "text", *(column.alias(name) for name, column in _document_keys().items())
    )
    first_lines = staged(_first_occurrences(keyed_docs, max_edits))
    kept_lines = first_lines
    if max_edits:
        near_duplicates = _find_near_duplicates(
            staged(_find_candidate_lines(keyed_docs, first_lines)), max_edits
        )
        kept_lines = lookup(first_lines, near_duplicates, ["place"], "anti")
    annotated_docs = join_lookup(
        docs, staged(_group_by_document(kept_lines, "kept_lines")), **_document_keys()
    )
    release_checkpoints(first_lines)

    empty_array = array().cast("array<int>")
    non_blank_line_nos = array_compact(
        transform(_split_lines(), lambda line, i: when(~_is_blank(line), i))
    )

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), array_size(lines) - 1), "removed_lines"
        )
        return array_join(transform(retained_line_nos, lambda i: lines[i]), "\n")

    return (
        annotated_docs.withColumn("kept_lines", coalesce("kept_lines", empty_array))
        .withColumn(
            "removed_lines",
            array_except(coalesce(non_blank_line_nos, empty_array), "kept_lines"),
        )
        .withColumn(
            "text",
            when(
                size("removed_lines") > 0, let(_split_lines(), rebuild_text)
            ).otherwise(col("text")),
        )
    )

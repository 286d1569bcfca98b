"""Document fingerprints based on a homomorphic multiset hash, built from native Spark column expressions.

Each paragraph (non-empty line) is hashed to a vector of 64 lanes. A fingerprint is the sum of a text's paragraph
vectors modulo 2**32, encoded as 512 hex digits. The sum is order-independent and can be updated incrementally:
inserting or deleting a paragraph adds or subtracts its vector without reading the rest of the text (Bellare and
Micciancio, "A New Paradigm for Collision-free Hashing", 1997).

Each lane of a paragraph vector is an odd 16-bit integer. Odd values cancel out only after 2**32 repeats, and small
values make the sums a random projection of the paragraph counts, which ``fingerprint_similarity`` relies on. The
hash protects against accidental collisions, not adversarial ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from clipshelf.llm.frames import let

LANES = 64
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def _sum_paragraph_vectors(text: Column) -> Column:
    """Return the element-wise sum of the hash vectors of a text's paragraphs."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")

    def sum_lane(digests: Column, lane: Column) -> Column:
        return aggregate(
            digests,
            lit(0).cast("long"),
            lambda acc, digest: acc
            + shiftright(xxhash64(lane, digest), 48).bitwiseOR(1),
        )

    return let(
        transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256))),
        lambda digests: transform(
            sequence(lit(1), lit(LANES)), lambda lane: sum_lane(digests, lane)
        ),
    )


def _to_hex(lanes: Column) -> Column:
    digits = transform(
        lanes, lambda lane: lpad(F.hex(pmod(lane, lit(_MODULUS))), _LANE_DIGITS, "0")
    )
    return lower(array_join(digits, ""))


def _from_hex(fingerprint: Column) -> Column:
    """Decode a hex fingerprint into an array of signed lane values."""
    return transform(
        regexp_extract_all(fingerprint, lit(f".{{{_LANE_DIGITS}}}"), 0),
        lambda digits: (conv(digits, 16, 10).cast("long") + _MODULUS // 2) % _MODULUS
        - _MODULUS // 2,
    )


def fingerprint_of(text: Column) -> Column:
    """Return the fingerprint of a text. Null or empty text has no paragraphs and yields all zeros."""
    return _to_hex(_sum_paragraph_vectors(text))


def update_fingerprint(
    fingerprint: Column, *, inserted: Column, deleted: Column
) -> Column:
    """Update a fingerprint by adding the paragraphs of ``inserted`` and removing those of ``deleted``.

    Either text may be null. A null fingerprint stays null.
    """
    deltas = zip_with(
        _sum_paragraph_vectors(inserted),
        _sum_paragraph_vectors(deleted),
        lambda added, removed: added - removed,
    )
    return _to_hex(
        zip_with(_from_hex(fingerprint), deltas, lambda lane, delta: lane + delta)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two fingerprinted texts have in common.

    The estimate is the Tanimoto coefficient of the two vectors. It is exactly 1 for equal fingerprints and
    otherwise has a standard error below 0.07. Returns null if either fingerprint is null.
    """

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def compute_lane_terms(left_lane: Column, right_lane: Column) -> Column:
        return struct(
            (left_lane.cast("double") * right_lane).alias("product"),
            F.pow(left_lane - right_lane, 2).alias("distance"),
        )

    def compute_tanimoto(terms: Column) -> Column:
        dot_product = greatest(sum_array(terms["product"]), lit(0.0))
        squared_distance = sum_array(terms["distance"])
        return when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    return let(
        zip_with(_from_hex(left), _from_hex(right), compute_lane_terms),
        compute_tanimoto,
    )


def with_fingerprints(
    docs_df: DataFrame, text: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of a text column. It is computed per row, so ids and duplicate rows have no effect."""
    return docs_df.withColumn(output_col, fingerprint_of(col(text)))

"""Streaming deduplication for arbitrarily late data, using a few bits of state per id.

``dropDuplicates`` without a watermark keeps one state row per id indefinitely. Here each range of 65,536 ids shares
one state row, encoded as a sorted array while sparse and as a bitmap once that is smaller (Chambi, Lemire, Kaser
and Godin, "Better bitmap performance with Roaring bitmaps", 2016). Both encodings are exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, shiftright
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_RANGE_BITS = 16
_RANGE_SIZE = 1 << _RANGE_BITS
_BITMAP_BYTES = _RANGE_SIZE // 8


def _decode_seen_ids(encoded: bytes) -> np.ndarray:
    """Decode state into a boolean mask of the range's seen ids. The byte length identifies the encoding."""
    if len(encoded) == _BITMAP_BYTES:
        return np.unpackbits(np.frombuffer(encoded, np.uint8)).astype(bool)
    seen = np.zeros(_RANGE_SIZE, bool)
    seen[np.frombuffer(encoded, "<u2")] = True
    return seen


def _encode_seen_ids(seen: np.ndarray) -> bytes:
    offsets = np.flatnonzero(seen).astype("<u2")
    return (offsets if offsets.nbytes < _BITMAP_BYTES else np.packbits(seen)).tobytes()


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Keep the first row to arrive for each bigint id. Rows with a null id are dropped.

    Denser ids need less state; the worst case, one id per range, takes one state row per id. Rows
    pass through pandas, so an integer column containing nulls is exact only up to 2**53.
    """

    def emit_unseen_rows(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        seen = _decode_seen_ids(state.get[0] if state.exists else b"")
        for pdf in batches:
            offsets, first_indices = np.unique(
                pdf[id_col].to_numpy() % _RANGE_SIZE, return_index=True
            )
            yield pdf.iloc[first_indices[~seen[offsets]]].drop(columns="_range")
            seen[offsets] = True
        state.update((_encode_seen_ids(seen),))

    with_ranges = stream.where(isnotnull(id_col)).withColumn(
        "_range", shiftright(id_col, _RANGE_BITS)
    )
    return with_ranges.groupBy("_range").applyInPandasWithState(
        emit_unseen_rows,
        stream.schema,
        "ids binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )

"""Vectorized parsing of a CSV chunk into records and fields. A chunk may begin inside a quoted field.

The grammar follows Python's ``csv`` module: a quote opens a quoted field only as the field's first character. The quote
state therefore depends only on runs of consecutive quotes. An even-length run preserves the state. An odd-length run
toggles it after a separator, and otherwise resets it to unquoted, as it either closes a field or is a stray quote.
"""

import numpy as np
import pyarrow as pa

_QUOTE, _COMMA, _RETURN, _LINE_FEED = b'",\r\n'


def _slice_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract byte ranges as a string array. The ranges must be in ascending order."""
    offsets = np.append(0, np.column_stack([starts, ends])).astype(np.int32)
    with_gaps = pa.Array.from_buffers(
        pa.string(), 2 * len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
    return with_gaps.take(np.arange(1, len(with_gaps), 2))


class Chunk:
    """CSV text ending in a line feed, made up of complete records and an optional partial record at each end.

    The leading partial record ends at ``head_end`` and the trailing one begins at ``tail_start``; each is None if that
    fragment is absent. Blank lines do not count as records.
    """

    def __init__(self, text: bytes, begins_inside: bool):
        self._data = data = np.frombuffer(text, np.uint8)
        quotes = np.flatnonzero(data == _QUOTE)
        run_starts = np.flatnonzero(np.diff(quotes, prepend=-2) > 1)
        self._runs = quotes[run_starts]
        self._run_lengths = np.diff(run_starts, append=len(quotes))
        self._follows_separator = np.isin(
            data[self._runs - 1], [_COMMA, _RETURN, _LINE_FEED]
        )

        is_odd = self._run_lengths % 2 == 1
        toggles = np.cumsum(np.append(begins_inside, is_odd & self._follows_separator))
        toggles_at_reset = np.maximum.accumulate(
            toggles * np.append(False, is_odd & ~self._follows_separator)
        )
        self._is_inside_before = (toggles - toggles_at_reset) % 2 == 1
        self.ends_inside = bool(self._is_inside_before[-1])

        ends = self._unquoted((data == _LINE_FEED) | (data == _RETURN))
        starts = np.append(0, ends + 1)
        starts_in_chunk = (starts > 0) | (not begins_inside)
        is_complete = starts_in_chunk[:-1] & (ends > starts[:-1])
        self._starts = starts[:-1][is_complete]
        self._ends = ends[is_complete]
        self.head_end = int(np.append(ends, len(data))[0]) if begins_inside else None
        self.tail_start = (
            int(starts[-1]) if self.ends_inside and starts_in_chunk[-1] else None
        )
        self.records_begun = len(self._starts) + (self.tail_start is not None)

    def texts(self) -> pa.Array:
        """Return the raw text of each complete record, without its line terminator."""
        return _slice_strings(self._data, self._starts, self._ends)

    def fields(self) -> pa.Array:
        """Return the list of field values for each complete record."""
        commas = self._unquoted(self._data == _COMMA)
        commas = commas[
            (commas >= (self.head_end or 0)) & (commas < self._ends.max(initial=0))
        ]
        starts = np.sort(np.append(self._starts, commas + 1), kind="stable")
        ends = np.sort(np.append(self._ends, commas), kind="stable")

        # A doubled quote is an escaped quote inside a quoted field, including right after the opening quote.
        lengths = self._run_lengths
        literal_counts = np.where(self._follows_separator, (lengths - 1) // 2, lengths)
        drop_counts = lengths - np.where(
            self._is_inside_before[:-1], lengths // 2, literal_counts
        )
        drop_indices = np.repeat(
            self._runs - np.cumsum(drop_counts) + drop_counts, drop_counts
        ) + np.arange(drop_counts.sum())
        shifted_bounds = (
            positions - np.searchsorted(drop_indices, positions)
            for positions in (starts, ends)
        )
        values = _slice_strings(np.delete(self._data, drop_indices), *shifted_bounds)
        offsets = np.append(np.searchsorted(starts, self._starts), len(starts))
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    def _unquoted(self, mask: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(mask)
        return positions[
            ~self._is_inside_before[np.searchsorted(self._runs, positions)]
        ]

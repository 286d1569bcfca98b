"""A double-array trie over byte strings (Aoe, 1989), with vectorized matching from many text positions at once."""

from collections.abc import Iterator, Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np


class DoubleArrayTrie(NamedTuple):
    """A state transitions on a byte to ``base[state] + byte`` if ``check`` at that index equals the state.

    The root is state 0. ``value[state]`` is the value of the key that ends in that state, or -1 if there is none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(values: Mapping[bytes, int]) -> DoubleArrayTrie:
    """Build the trie, assigning each state the first base at which all its children fit into free slots."""
    base, check, value = {}, {}, {}
    occupied = bytearray(b"\1" * 256)
    first_free = len(occupied)
    queue = [(0, 0, sorted(values))]
    for state, depth, keys in queue:
        if keys and len(keys[0]) == depth:
            value[state], keys = values[keys[0]], keys[1:]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        occupied.extend(bytes(512 - (len(occupied) - 1 - occupied.rfind(1))))
        min_byte = min(children)
        slot = first_free = occupied.find(0, first_free)
        while any(occupied[slot - min_byte + byte] for byte in children):
            slot = occupied.find(0, slot + 1)
        base[state] = slot - min_byte
        for byte, child_keys in children.items():
            child = base[state] + byte
            occupied[child], check[child] = 1, state
            queue.append((child, depth + 1, child_keys))

    def to_array(entries: dict[int, int], fill_value: int) -> np.ndarray:
        array = np.full(len(occupied), fill_value, np.int32)
        array[list(entries)] = list(entries.values())
        return array

    return DoubleArrayTrie(to_array(base, 0), to_array(check, -1), to_array(value, -1))


def find_matches(
    trie: DoubleArrayTrie, data: np.ndarray, max_lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield all key occurrences as ``(length, starts, values)``, in order of increasing length.

    ``max_lengths`` limits the length of a match starting at each position.
    """
    starts = np.flatnonzero(max_lengths)
    states = np.zeros(len(starts), np.int32)
    length = 0
    while len(starts):
        next_states = trie.base.take(states) + data.take(starts + length)
        is_child = trie.check.take(next_states) == states
        length += 1
        values = trie.value.take(next_states)
        matched = np.flatnonzero(is_child & (values >= 0))
        yield length, starts[matched], values[matched]
        active = np.flatnonzero(is_child & (max_lengths.take(starts) > length))
        starts = starts[active]
        states = next_states[active]

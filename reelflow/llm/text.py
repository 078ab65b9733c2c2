"""Words and word n-grams of whole batches of texts, hashed with numpy.

A word is a longest run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return. Everything works on the UTF-8 bytes of an Arrow column, so no
Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_random = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_POWERS = np.multiply.accumulate(np.full(1 << 16, 0x9E3779B97F4A7C15, np.uint64))
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(b" \t\n\v\f\r")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words(NamedTuple):
    hashes: np.ndarray  # one per word
    first: np.ndarray  # of each text, the number of its first word; one more at the end


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows with about ``limit`` bytes together.

    The column is Arrow's string or binary; a null counts as an empty text. A text longer
    than the limit comes alone and whole.
    """
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Hashes of the lower-cased (A-Z) words of the texts that ``offsets`` cut ``data`` into."""
    inside = _IS_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, offsets)
    letters = _LOWER[data[inside]]
    own = np.flatnonzero(begins[inside])
    if not len(own):
        return Words(np.empty(0, np.uint64), first)
    place = np.arange(len(letters)) - np.repeat(own, np.diff(own, append=len(letters)))
    return Words(mix(np.add.reduceat(_BYTE_VALUE[letters] * _POWERS[place & 0xFFFF], own)), first)


def shingles(found: Words, n: int) -> list[np.ndarray]:
    """Of each text the hashes of its runs of ``n`` words, repeats kept, in text order.

    A text of fewer words has one run, all its words; one without words has none.
    """
    h, first = found
    runs = np.zeros(max(0, len(h) - n + 1), np.uint64)
    for i in range(n):
        runs = mix(runs + h[i : len(h) - n + 1 + i]) if len(runs) else runs
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= n:
            out.append(runs[a : b - n + 1])
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for x in h[a:b]:
                whole = mix(whole + x)
            out.append(whole)
        else:
            out.append(runs[:0])
    return out

"""Hashes of all words of many texts at once, in numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lotline.llm.text import raw_bytes

MIX = np.uint64(0x9E3779B97F4A7C15)
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])  # ASCII white space
KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)  # the lowest k bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits; no two values meet."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_stretches(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each stretch of ``data``, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    left = end - start
    out = mix(left.astype(np.uint64) * MIX)
    at, rows = start, None
    while len(at):
        part = eight[at] & KEEP[np.minimum(left, 8)]
        if rows is None:
            out = mix(out ^ part)
        else:
            out[rows] = mix(out[rows] ^ part)
        more = np.flatnonzero(left > 8)
        rows = more if rows is None else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def word_places(texts: pa.Array, between: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``data, start, end, bounds``: the bytes of all texts, where each word
    starts and ends in them, and the texts' n + 1 bounds in the row of words.
    ``between`` marks the bytes that separate words, ASCII white space by default."""
    data, ends = raw_bytes(texts)
    blank = np.ones(len(data) + 1, bool)
    blank[:-1] = between[data]
    first = ~blank[:-1]
    last = first.copy()
    inside = ends[1:-1][(ends[1:-1] > 0) & (ends[1:-1] < len(data))]
    first[1:] &= blank[:-2] if len(data) else first[1:]
    first[inside] = ~blank[inside]  # a text's first word may follow another text's last one directly
    last &= blank[1:]
    last[inside - 1] = ~blank[inside - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, start, end, np.searchsorted(start, ends)

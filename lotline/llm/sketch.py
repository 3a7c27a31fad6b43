"""Count-min sketches over a corpus: which keys may occur often enough.

Every task sketches its own keys: a key adds its weight to one cell in each
row of the sketch. Sketches are cut into pieces, which are added up in
parallel. A cell's total is never below the count of a key in it, so a filter
on the totals passes every key that occurs ``least`` times, and few others.

The sketch has three cells or more for each key up to ``2 ** MOST_BITS`` cells a
row; the marks of those that reach ``least`` are all that goes to the tasks,
64 MB a row at most. In a corpus that would need more cells the filter passes
more keys than it has to, but still loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lotline.llm.hashing import mix
from lotline.llm.tables import shuffles_removed

ROWS, PIECE_BITS, MOST_BITS = 2, 20, 29
HELD = 4_000_000  # keys that a task sketches at a time
MOST = 255  # totals stop here
PIECES = "piece int, hits int, gaps binary, counts binary"


def bits_for(keys: int) -> int:
    """log2 of a row's cells for so many keys."""
    return int(np.clip(int(3 * keys).bit_length(), PIECE_BITS, MOST_BITS))


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return (mix(keys + np.uint64(row)) >> np.uint64(64 - bits)).astype(np.uint32)


def pieces(keys: np.ndarray, weights: np.ndarray | None, bits: int) -> Iterator[pa.RecordBatch]:
    """The sketch of these keys: for each piece, the gaps between the cells that are
    hit (their low bytes, then the rest), and the cells' totals."""
    for row in range(ROWS):
        cell = cells(keys, row, bits)
        if weights is None:
            cell.sort()
            first = np.flatnonzero(np.diff(cell, prepend=~cell[0]))
            n = np.diff(np.append(first, len(cell)))
        else:
            both = cell.astype(np.uint64) << np.uint64(8) | np.minimum(weights, MOST).astype(np.uint64)
            both.sort()
            cell = (both >> np.uint64(8)).astype(np.uint32)
            first = np.flatnonzero(np.diff(cell, prepend=~cell[0]))
            n = np.add.reduceat(both & np.uint64(255), first)
        cell, n = cell[first], np.minimum(n, MOST).astype(np.uint8)
        cuts = np.searchsorted(cell, np.arange((1 << bits - PIECE_BITS) + 1, dtype=np.uint64) << np.uint64(PIECE_BITS))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
            if a < b:
                gap = np.diff(cell[a:b] & np.uint32((1 << PIECE_BITS) - 1), prepend=np.uint32(0))
                packed = gap.astype(np.uint8).tobytes() + (gap >> np.uint32(8)).astype("<u2").tobytes()
                yield pa.record_batch({
                    "piece": pa.array([row << bits - PIECE_BITS | k], pa.int32()),
                    "hits": pa.array([b - a], pa.int32()),
                    "gaps": pa.array([pa.compress(packed, "zstd", asbytes=True)], pa.binary()),
                    "counts": pa.array([pa.compress(n[a:b], "zstd", asbytes=True)], pa.binary())})


def sketched(found: Iterator[tuple[np.ndarray, np.ndarray | None]], bits: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a task's sketches, given its keys and their weights (None: 1 each)."""
    keys, weights, n = [], [], 0
    for key, weight in found:
        for at in range(0, len(key), HELD):
            keys.append(key[at:at + HELD])
            weights.append(None if weight is None else np.minimum(weight[at:at + HELD], MOST).astype(np.uint8))
            n += len(keys[-1])
            if n >= HELD:
                yield from pieces(np.concatenate(keys), None if weight is None else np.concatenate(weights), bits)
                keys, weights, n = [], [], 0
    if n:
        yield from pieces(np.concatenate(keys), None if weights[0] is None else np.concatenate(weights), bits)


def frequent(parts: DataFrame, bits: int, least: int) -> np.ndarray:
    """Packed marks of the cells whose total reaches ``least``, row after row;
    ``parts`` are the pieces of all tasks."""
    size = 1 << PIECE_BITS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(size, np.uint16)
        for b in batches:
            for piece, hits, gaps, counts in zip(*(c.to_pylist() for c in b.columns)):
                if last not in (None, piece):
                    yield marks(last, total)
                    total[:] = 0
                last = piece
                gaps = pa.decompress(gaps, 3 * hits, "zstd", asbytes=True)
                gap = np.frombuffer(gaps, np.uint8, hits) + (np.frombuffer(gaps, "<u2", hits, hits).astype(np.int64) << 8)
                n = np.frombuffer(pa.decompress(counts, hits, "zstd", asbytes=True), np.uint8)
                at = np.cumsum(gap)
                total[at] = np.minimum(total[at] + n, MOST)
        if last is not None:
            yield marks(last, total)

    def marks(piece: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"piece": pa.array([piece], pa.int32()),
                                "marks": pa.array([np.packbits(total >= least).tobytes()], pa.binary())})

    out = np.zeros((ROWS << bits - PIECE_BITS, size // 8), np.uint8)
    with shuffles_removed(parts.sparkSession):
        done = (parts.repartition("piece").sortWithinPartitions("piece")
                .mapInArrow(add, "piece int, marks binary").toArrow())  # ROWS << MOST_BITS bits at most
    for piece, packed in zip(done["piece"].to_pylist(), done["marks"]):
        out[piece] = np.frombuffer(packed.as_buffer(), np.uint8)
    return out.reshape(ROWS, -1)


def compressed(marks: np.ndarray) -> bytes:
    """``marks`` for sending to every task: few of them are set, and each executor keeps a copy on its disk."""
    return pa.compress(marks.tobytes(), "zstd", asbytes=True)


def restored(data: bytes, bits: int) -> np.ndarray:
    """The marks, for sketches of 2 ** ``bits`` cells a row, that :func:`compressed` took."""
    size = ROWS << bits - 3
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8).reshape(ROWS, -1)


def may_be_frequent(keys: np.ndarray, marks: np.ndarray, bits: int) -> np.ndarray:
    """Whether each key may occur as often as :func:`frequent` asked for."""
    found = np.ones(len(keys), bool)
    for row in range(ROWS):
        cell = cells(keys, row, bits)
        found &= (marks[row][cell >> np.uint32(3)] << (cell & np.uint32(7)).astype(np.uint8) & 128).astype(bool)
    return found

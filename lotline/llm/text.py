"""Text columns of Arrow batches: cutting by volume and splitting into words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def by_volume(batches: Iterable[pa.RecordBatch], column: str,
              limit: int = 24 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``column``.

    A longer text stands alone, so a task holds one text or ``limit`` bytes
    at a time however many rows Spark sends at once.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size, dtype=np.int64) - size) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def utf8(batch: pa.RecordBatch, column: str) -> pa.Array:
    """A text column without nulls: a missing text is an empty one."""
    return pc.fill_null(batch.column(column), "")


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text array in one row, and the n + 1 bounds of its texts."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
    if not ends[-1]:
        return np.zeros(0, np.uint8), ends
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
    first = int(offsets[texts.offset])
    return np.frombuffer(texts.buffers()[2], np.uint8)[first:first + int(ends[-1])], ends


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of every text, with A-Z lower-cased: runs of anything but ASCII
    white space. Returns all words in order and the number of words per text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    flat, bounds = split.flatten(), split.offsets.to_numpy().astype(np.int64)
    bounds = bounds - bounds[0]
    full = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(full, dtype=np.int64)])
    return flat if full.all() else flat.filter(pa.array(full)), np.diff(before[bounds])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each stretch of ``values`` between consecutive bounds; 0 if empty."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[bounds[1:]] - total[bounds[:-1]]

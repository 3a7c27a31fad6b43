"""Passages that stand in more than one document, kept only where they occur first.

A count-min sketch of all word windows tells which of them may be repeated;
only these are grouped exactly, by a 96-bit digest. Documents are dealt into
batches of some megabytes. A batch sends each of its windows once, however many of its
documents share it, and gets back those that a document with a smaller id has
too, so that a passage in a third of all documents costs one row a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.hashing import MIX, hash_stretches, mix, word_places
from lotline.llm.sketch import PIECES, bits_for, frequent, may_be_frequent, sketched
from lotline.llm.text import by_volume, utf8

SIZE = 13  # words of a window
VOLUME = 8 << 20  # bytes of text in a batch
WORD_BYTES = 6  # of an average word with its space, for the size of the sketch
NO_ID = (1 << 63) - 1  # documents without an id come last
KEPT = "doc_id long, n_words long, n_removed long, kept string"


class Windows(NamedTuple):
    data: np.ndarray  # bytes of all texts
    start: np.ndarray  # of each word
    end: np.ndarray
    bounds: np.ndarray  # of the texts in the row of words
    at: np.ndarray  # first word of each window
    text: np.ndarray  # which text it is in
    digest: np.ndarray
    check: np.ndarray


def windows(texts: pa.Array, size: int) -> Windows:
    data, start, end, bounds = word_places(texts)
    word = hash_stretches(data, start, end)
    other = mix(word ^ MIX)
    n = max(0, len(word) - size + 1)
    digest, check = np.zeros((2, n), np.uint64)
    for k in range(size if n else 0):
        digest = digest * MIX + word[k:k + n]
        check = check * MIX + other[k:k + n]
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at = np.flatnonzero(text[:n] == text[len(text) - n:])
    return Windows(data, start, end, bounds, at, text[at], mix(digest[at]), (check[at] >> np.uint64(32)).astype(np.uint32))


def ids(b: pa.RecordBatch) -> np.ndarray:
    return pc.fill_null(b.column("doc_id"), NO_ID).to_numpy()


def kept_texts(w: Windows, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))[keep]
    start, end = w.start[keep], w.end[keep]
    follows = np.append(text[1:] == text[:-1], np.zeros(min(1, len(text)), bool))
    mark = np.zeros(len(w.data) + 2, np.int8)
    mark[start] += 1
    mark[end + follows] -= 1  # the byte after a word becomes its space
    data = w.data.copy()
    data[end[follows]] = 32
    size = np.bincount(text, end - start + follows, len(w.bounds) - 1).astype(np.int64)
    out = data[np.cumsum(mark[:len(data)], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.large_string(), len(size), [
        None, pa.py_buffer(np.concatenate([[0], np.cumsum(size)])), pa.py_buffer(out)]).cast(pa.string())


def without_repeats(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each row of ``docs`` (doc_id, text).

    A word is removed if it lies in a window of ``size`` words that also
    starts in a document with a smaller ``doc_id``. Windows are judged on
    the input, not on what is left. ``kept`` joins the other words by one space. Words are
    runs of anything but ASCII white space. A missing text has no words; a
    shorter text than a window stays; a document without an id comes after all
    others; rows that share an id, repeated ones included, remove nothing from
    each other. Other columns are not read.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = bits_for(n_bytes // WORD_BYTES)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sketched(((windows(utf8(b, "text"), size).digest, None) for b in by_volume(batches, "text", VOLUME)), bits)

    marks = spark.sparkContext.broadcast(frequent(docs.select("text").mapInArrow(sketch, PIECES), bits, 2))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for many in by_volume(batches, "text", VOLUME):
            batch = many.column("batch").to_numpy()
            cuts = np.flatnonzero(np.diff(batch)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(batch)]):
                part = many.slice(a, b - a)
                w = windows(utf8(part, "text"), size)
                may = np.flatnonzero(may_be_frequent(w.digest, marks.value, bits))
                if not len(may):
                    continue
                may = may[np.argsort(w.digest[may])]
                digest, check, doc = w.digest[may], w.check[may], ids(part)[w.text[may]]
                new = (np.diff(digest, prepend=~digest[0]) != 0) | (np.diff(check, prepend=check[0]) != 0)
                first = np.flatnonzero(new)
                yield pa.record_batch({
                    "batch": pa.array(np.full(len(first), batch[a])), "digest": digest[first].view(np.int64),
                    "check": check[first].view(np.int32), "least": (least := np.minimum.reduceat(doc, first)),
                    "several": least < np.maximum.reduceat(doc, first)})

    def remove(texts: pa.Table, known: pa.Table) -> pa.Table:
        digest = known["digest"].to_numpy().view(np.uint64)
        order = np.argsort(digest)
        digest, first = digest[order], known["first"].to_numpy()[order]
        out = []
        for b in by_volume(texts.to_batches(), "text", VOLUME):
            w = windows(utf8(b, "text"), size)
            gone = np.zeros(len(w.start) + 1, np.int32)
            if len(digest):
                found = np.minimum(np.searchsorted(digest, w.digest), len(digest) - 1)
                hit = (digest[found] == w.digest) & (first[found] < ids(b)[w.text])
                gone += np.bincount(w.at[hit], minlength=len(gone)) - np.bincount(w.at[hit] + size, minlength=len(gone))
            keep = np.cumsum(gone[:-1]) == 0
            n, left = np.diff(w.bounds), np.diff(np.concatenate([[0], np.cumsum(keep)])[w.bounds])
            out.append(pa.record_batch({"doc_id": b.column("doc_id"), "n_words": n, "n_removed": n - left,
                                        "kept": kept_texts(w, keep)}))
        none = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])
        return pa.Table.from_batches(out, None if out else none)

    n_batches = max(n_bytes // VOLUME, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = (docs.select("doc_id", "text", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_batches)).alias("batch"))
             .repartition("batch"))
    sent = dealt.sortWithinPartitions("batch").mapInArrow(candidates, "batch long, digest long, check int, least long, several boolean")
    same = Window.partitionBy("digest", "check")
    known = (sent.withColumn("first", F.min("least").over(same)).where("several or first < least")
             .select("batch", "digest", "first"))
    return dealt.groupBy("batch").cogroup(known.groupBy("batch")).applyInArrow(remove, KEPT)

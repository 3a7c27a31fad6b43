"""SimHash near-duplicates: fingerprints, links within two bits, components.

Two fingerprints that differ in at most two bits agree, in one of their two
halves, up to one bit. The index therefore holds each half with each of its
bits deleted in turn; fingerprints that share such an entry are candidates.
Candidates are verified by a second equality join, on the fingerprints at
most one bit away from them: two fingerprints lie within two bits of each
other exactly if such a neighbour is common to both. Each common neighbour
links its fingerprints to the smallest of them, so even a large group of copies yields
links in proportion to its size, never all its pairs.

Each fingerprint stands for some 65 rows of these joins, which Spark does not
foresee from the size of the stored table. It would send such a join's smaller side
to every task, over the driver; the merge hints keep both sides in shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lotline.llm.components import components
from lotline.llm.tables import saved, small_batches
from lotline.llm.text import by_volume, utf8

SEED = 42


def fingerprint(text: bytes, width: int) -> int:
    """A bit is set if it is set in over half the hashes of the text's shingles."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) > width:
        ends = np.cumsum([len(w) + 1 for w in words])
        first, last = [0, *ends[:-width].tolist()], (ends[width - 1:] - 1).tolist()
        shingles = map(line.__getitem__, map(slice, first, last))
    else:
        shingles = [line]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes())


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of each whole text as a signed 64-bit integer."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_volume(batches, "text"):
            fp = np.fromiter((fingerprint(t.encode(), width) for t in utf8(b, "text").to_pylist()), np.uint64, b.num_rows)
            yield pa.record_batch({"doc_id": b.column("doc_id"), "fp": fp.view(np.int64)})

    return docs.select("doc_id", "text").mapInArrow(of, "doc_id long, fp long")


def deletions(fps: DataFrame) -> DataFrame:
    """``fp, half, entry``: each half with one bit deleted, marked with its place."""
    return fps.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place")).select(
        "fp", "place", F.expr("""(fp & if(place < 32, 4294967295L, -4294967296L))
                                 & ~shiftleft(1L, place)""").alias("entry"))


def links(fps: DataFrame) -> DataFrame:
    """``a, b``: links that join all of the distinct ``fp`` that lie within two
    bits of each other, directly or over others, in one component."""
    shared = deletions(fps).groupBy("place", "entry").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = deletions(fps).join(shared.hint("merge"), ["place", "entry"], "left_semi").select("fp").distinct()
    near = saved(candidates, "near").select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("place")).select(
        "fp", F.expr("if(place < 0, fp, fp ^ shiftleft(1L, place))").alias("neighbour"))
    least = near.groupBy("neighbour").agg(F.min("fp").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    return near.join(least.hint("merge"), "neighbour").where("a <> fp").select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs``.

    ``fingerprint`` is written in 16 hexadecimal digits; ``component_id`` is
    the smallest ``doc_id`` that links of at most two bits reach. Texts
    without words, missing ones included, have fingerprint zero and are
    linked like any other. Shorter texts than ``width`` words are one shingle.
    Repeated rows stay repeated; rows without ``doc_id`` take part but name no component.
    """
    with small_batches(docs.sparkSession):
        marked = saved(fingerprints(docs, width), "fingerprints")
    fps = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    group = components(links(fps.select("fp")))
    root = fps.join(group.hint("merge"), fps.fp == group.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    named = root.join(root.groupBy("root").agg(F.min("least").alias("component_id")), "root").select("fp", "component_id")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

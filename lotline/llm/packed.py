"""Token-id files: canonical length-limited Huffman codes in independent blocks.

A file set has two tables. ``code`` holds the code length of every id that
occurs; lengths alone define a canonical code. ``blocks`` holds the documents
in ascending ``doc_id`` order, some hundred thousand ids to a block. A block
is decoded by itself: it lists its documents and the bit offset of every
``STEP``-th id, and all its stretches are decoded side by side by table.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotline.llm.tables import saved
from lotline.llm.text import by_volume, utf8
from lotline.llm.tokens import VOLUME, encoder

LONGEST = 20  # bits of a code
STEP = 256  # ids between two bit offsets
BLOCK_IDS = 250_000  # ids after which a block ends
BUCKETS = 20_000  # ranges of doc_id at most; with more data they grow

ENCODED = "doc_id long, n_ids long, ids binary, counts binary"
PACKED = "bucket int, doc_id long, n_ids long, bits binary, offsets binary"
BLOCK = "bucket int, block int, n_ids long, doc_ids array<long>, doc_n_ids array<long>, bits binary, offsets binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most ``longest`` bits for symbols with these
    counts (over 0), by the package-merge algorithm."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    row, from_leaf = leaves, []
    for _ in range(longest - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([leaves, pairs])
        by = np.argsort(both, kind="stable")
        row = both[by]
        from_leaf.append(by < n)
    length, take = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(from_leaf):
        used = int(leaf[:take].sum())
        length[:used] += 1
        take = 2 * (take - used)
    length[:take] += 1
    out = np.empty(n, np.int64)
    out[order] = length
    return out


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then of symbol, as the lengths define them."""
    order = np.argsort(lengths, kind="stable")
    steps = np.int64(1) << (LONGEST - lengths[order])
    codes = np.empty(len(lengths), np.int64)
    codes[order] = (np.cumsum(steps) - steps) >> (LONGEST - lengths[order])
    return codes


def pack(ids: np.ndarray, bounds: np.ndarray, code: np.ndarray, length: np.ndarray):
    """Bits of all texts, each from a whole byte on: the bytes, their n + 1
    bounds and the bit offset of each id in its text."""
    n = length[ids]
    end = np.concatenate([[0], np.cumsum(n)])
    size = (end[bounds[1:]] - end[bounds[:-1]] + 7) // 8
    bytes_at = np.concatenate([[0], np.cumsum(size)])
    inside = end[:-1] - np.repeat(end[bounds[:-1]], np.diff(bounds))
    at = inside + np.repeat(bytes_at[:-1] * 8, np.diff(bounds))
    out = np.zeros(int(bytes_at[-1]) // 4 + 2, np.uint64)
    if len(ids):
        word = at >> 5
        window = code[ids].astype(np.uint64) << (64 - n - (at & 31)).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] += np.add.reduceat(window >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(window & np.uint64(0xFFFFFFFF), first)
    return out.astype(">u4").tobytes(), bytes_at, inside


def unpack(bits: bytes, offsets: np.ndarray, counts: np.ndarray, symbol: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Ids of stretches that start at these bit offsets and hold so many ids."""
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.uint32)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    first = np.cumsum(counts) - counts
    order = np.argsort(-counts, kind="stable")
    at, put = offsets[order].astype(np.int64), first[order]
    alive = np.searchsorted(-counts[order], -np.arange(int(counts.max(initial=0))), "left")
    out = np.empty(int(counts.sum()), np.uint32)
    for k, m in enumerate(alive):
        at, put = at[:m], put[:m]
        index = words[at >> 3] << (at & 7).astype(np.uint32) >> np.uint32(32 - LONGEST)
        out[put + k] = symbol[index]
        at = at + length[index]
    return out


def encode_documents(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """``doc_id, n_ids, ids, counts``: each whole text's ids and ``end_id``, as
    unsigned 32-bit integers. One row in some megabytes of text has ``counts``:
    ids and how often they occur in these."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_volume(batches, "text", VOLUME):
            ids, bounds = encoder(shared.value).encode(utf8(b, "text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            n = np.bincount(ids)
            counts = np.stack([np.flatnonzero(n), n[n > 0]]).astype("<i8").tobytes()
            yield pa.record_batch({"doc_id": b.column("doc_id"), "n_ids": np.diff(bounds), "ids": slices(ids, bounds),
                                   "counts": pa.array([counts] + [None] * (b.num_rows - 1), pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(encode, ENCODED)


def slices(values: np.ndarray | bytes, bounds: np.ndarray) -> pa.Array:
    """Binary array of the stretches of ``values`` between consecutive bounds."""
    width = 1 if isinstance(values, bytes) else values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(values)])


def joined(column: pa.Array, dtype: str) -> np.ndarray:
    """All values of a binary column in one row."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view(dtype)


def sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for b in batches:
        for counts in b.column("counts").to_pylist():
            ids, n = np.frombuffer(counts, "<i8").reshape(2, -1)
            total = np.pad(total, (0, max(0, int(ids[-1]) + 1 - len(total))))
            total[ids] += n
    ids = np.flatnonzero(total)
    yield pa.record_batch({"id": ids, "n": total[ids]})


def write(docs: DataFrame, vocabulary: str, end_id: int, path: str, block_ids: int = BLOCK_IDS) -> None:
    """Encode the whole texts of ``docs`` into token-id files under ``path``.

    Missing texts count as empty and hold ``end_id`` alone. Repeated ids of
    documents stay side by side, and documents without an id come first.
    """
    spark = docs.sparkSession
    ids = saved(encode_documents(docs, vocabulary, end_id), "token-ids")
    counts = (ids.where("counts is not null").select("counts").mapInArrow(sum_counts, "id long, n long").groupBy("id")
              .agg(F.sum("n").alias("n")).orderBy("id").toArrow())  # a row for each id of the vocabulary at most
    symbols = counts["id"].to_numpy()
    lengths = code_lengths(counts["n"].to_numpy()) if len(symbols) else np.zeros(0, np.int64)
    code, length = np.zeros((2, int(symbols.max(initial=0)) + 1), np.int64)
    code[symbols], length[symbols] = canonical_codes(lengths), lengths
    spark.createDataFrame(pa.table({"id": symbols, "length": lengths})).coalesce(1).write.parquet(f"{path}/code")

    of = ids.agg(F.sum("n_ids"), F.count("doc_id")).first()
    total = of[0] or 0
    n_buckets = 1 + total // max(8 * block_ids, total // BUCKETS)
    shares = [k / n_buckets for k in range(1, n_buckets)]
    cuts = ids.agg(F.percentile_approx("doc_id", shares, 100 * n_buckets)).first()[0] if shares and of[1] else []
    shared = spark.sparkContext.broadcast((code, length, np.unique(np.array(cuts, np.int64))))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, length, cuts = shared.value
        for b in by_volume(batches, "ids", 2 << 20):
            bounds = np.concatenate([[0], np.cumsum(b.column("n_ids").to_numpy())])
            bits, bytes_at, inside = pack(joined(b.column("ids"), "<u4"), bounds, code, length)
            steps = (np.diff(bounds) + STEP - 1) // STEP
            ends = np.concatenate([[0], np.cumsum(steps)])
            mark = np.repeat(bounds[:-1] - ends[:-1] * STEP, steps) + np.arange(ends[-1]) * STEP
            where = np.searchsorted(cuts, pc.fill_null(b.column("doc_id"), np.iinfo(np.int64).min).to_numpy(), "left")
            yield pa.record_batch({"bucket": where.astype(np.int32), "doc_id": b.column("doc_id"), "n_ids": b.column("n_ids"),
                                   "bits": slices(bits, bytes_at), "offsets": slices(inside[mark].astype("<u4"), ends)})

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n, last, block = [], 0, None, 0
        for b in batches:
            for row in zip(*(b.column(c).to_pylist() for c in ("bucket", "doc_id", "n_ids", "bits", "offsets"))):
                if held and (n >= block_ids or row[0] != last):
                    yield block_of(held, block)
                    held, n, block = [], 0, block + 1
                held.append(row)
                n, last = n + row[2], row[0]
        if held:
            yield block_of(held, block)

    (ids.drop("counts").mapInArrow(compress, PACKED).repartition(n_buckets, "bucket")
     .sortWithinPartitions("bucket", F.col("doc_id").asc_nulls_first(), "n_ids", "bits")
     .mapInArrow(assemble, BLOCK).write.option("compression", "none").parquet(f"{path}/blocks"))


def block_of(rows: list[tuple], block: int) -> pa.RecordBatch:
    """One block of (bucket, doc_id, n_ids, bits, offsets) rows."""
    bits = b"".join(r[3] for r in rows)
    before = np.cumsum([0] + [len(r[3]) * 8 for r in rows[:-1]])
    offsets = [np.frombuffer(r[4], "<u4") + b for r, b in zip(rows, before.tolist())]
    return pa.record_batch({
        "bucket": pa.array([rows[0][0]], pa.int32()), "block": pa.array([block], pa.int32()),
        "n_ids": [sum(r[2] for r in rows)], "doc_ids": pa.array([[r[1] for r in rows]], pa.list_(pa.int64())),
        "doc_n_ids": [[r[2] for r in rows]], "bits": pa.array([bits], pa.binary()),
        "offsets": pa.array([np.concatenate(offsets).astype("<u8").tobytes()], pa.binary())})


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``bucket, block, doc_id, inside, n_tokens, ids_crc32, ids`` of token-id files.

    Each document comes with its ids as little-endian unsigned 32-bit integers
    (NULL unless ``with_ids``), their CRC-32, and how many ids stand before it in its block.
    """
    code = spark.read.parquet(f"{path}/code").orderBy("id").toArrow()
    symbols, lengths = code["id"].to_numpy(), code["length"].to_numpy()
    symbol, length = np.zeros(1 << LONGEST, np.uint32), np.ones(1 << LONGEST, np.uint8)
    order = np.argsort(lengths, kind="stable")
    width = np.int64(1) << (LONGEST - lengths[order])
    symbol[: width.sum()], length[: width.sum()] = np.repeat(symbols[order], width), np.repeat(lengths[order], width)
    shared = spark.sparkContext.broadcast((symbol, length))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, length = shared.value
        for b in batches:
            for k in range(b.num_rows):
                doc_ids = b.column("doc_ids").slice(k, 1).flatten()
                n = b.column("doc_n_ids").slice(k, 1).flatten().to_numpy()
                steps = (n + STEP - 1) // STEP
                counts = np.full(int(steps.sum()), STEP)
                counts[np.cumsum(steps) - 1] = n - (steps - 1) * STEP
                ids = unpack(b.column("bits")[k].as_py(), np.frombuffer(b.column("offsets")[k].as_py(), "<u8"),
                             counts, symbol, length)
                bounds = np.concatenate([[0], np.cumsum(n)])
                texts = slices(ids.astype("<u4"), bounds)
                yield pa.record_batch({
                    "bucket": pa.array(np.full(len(n), b.column("bucket")[k].as_py(), np.int32)),
                    "block": pa.array(np.full(len(n), b.column("block")[k].as_py(), np.int32)),
                    "doc_id": doc_ids, "inside": bounds[:-1], "n_tokens": n,
                    "ids_crc32": pa.array([zlib.crc32(x.as_buffer()) for x in texts], pa.int64()),
                    "ids": texts if with_ids else pa.nulls(len(n), pa.binary())})

    return (spark.read.schema(BLOCK).parquet(f"{path}/blocks")
            .mapInArrow(decode, "bucket int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long, ids binary"))


def with_start(documents: DataFrame, path: str) -> DataFrame:
    """Rows of :func:`read` with ``start``, the number of ids before them in the
    whole set, in place of ``bucket, block, inside``. Drop ``ids`` before if
    they are not needed."""
    sizes = documents.sparkSession.read.schema(BLOCK).parquet(f"{path}/blocks").select("bucket", "block", "n_ids")
    buckets = sizes.groupBy("bucket").agg(F.sum("n_ids").alias("n")).select(
        "bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("bucket_start"))
    inside = F.sum("n_ids").over(Window.partitionBy("bucket").orderBy("block")) - F.col("n_ids")
    starts = (sizes.withColumn("block_start", inside).join(buckets, "bucket")
              .select("bucket", "block", (F.col("bucket_start") + F.col("block_start")).alias("before")))
    return (documents.join(starts, ["bucket", "block"])
            .withColumn("start", F.col("before") + F.col("inside")).drop("bucket", "block", "inside", "before"))

"""Language-model scores of whole documents, next to those of word counts.

Words are counted over all training documents. The most frequent ones go to
every task; a document's remaining words are joined to the full table of
counts. The recurrent network predicts the most frequent words one by one and
all others together, shared out by their counts. It learns from every training
document: each task trains a copy of it on its own texts, and the copies' mean
goes into the next round.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.recurrent import Network
from lotline.llm.tables import saved
from lotline.llm.text import by_volume, sums, utf8, words

FREQUENT = 1_000_000  # words whose counts go to every task, at most
VOCABULARY = 2047  # words that the network knows by themselves, the end of a text included; more in a large corpus
ROUNDS = 3  # times that the tasks' networks are averaged in a pass over the texts
PASSES = 1  # over all training texts, whatever their number
SLICE = 1 << 13  # weights averaged at a time
END = ""  # no word is empty


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in by_volume(batches, "text"):
        of = words(utf8(b, "text"))[0].value_counts()
        yield pa.record_batch({"word": of.field("values"), "n": of.field("counts")})
        yield pa.record_batch({"word": [END], "n": [b.num_rows]})


def word_ids(texts: pa.Array, known: pa.Array):
    """Rank in ``known`` (0: end) of every word and end of the texts, else -1;
    the texts' bounds in it; and the words that are not known, in order."""
    flat, n = words(texts)
    coded = flat.dictionary_encode()
    rank = pc.fill_null(pc.index_in(coded.dictionary, value_set=known), -1).to_numpy().astype(np.int64)
    ids = rank[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.int64)
    ends = np.concatenate([[0], np.cumsum(n)])
    other = flat.filter(pa.array(ids < 0))
    return np.insert(ids, ends[1:], 0), ends + np.arange(len(ends)), other


def network_ids(ids: np.ndarray, size: int) -> np.ndarray:
    return np.where((ids < 0) | (ids >= size), size, ids)


def mean_weights(copies: pa.Table) -> pa.Table:
    """Mean of one slice of the weights over all tasks, by the tokens they learned from."""
    copies = copies.sort_by("task")
    n = copies["n"].to_numpy().astype(np.float64)
    total = sum(k * np.frombuffer(w.as_py(), np.float32) for k, w in zip(n / n.sum(), copies["weights"]))
    return pa.table({"slice": copies["slice"][:1], "weights": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def train_network(network: Network, texts: DataFrame, known: Broadcast, size: int, passes: int) -> None:
    """Fits ``network`` to all of ``texts`` (doc_id, text), which stay in their tasks."""
    for k in range(passes * ROUNDS):
        start = texts.sparkSession.sparkContext.broadcast(network)
        rate = 0.01 * (1 - 0.9 * k / (passes * ROUNDS))

        def train(batches, start=start, rate=rate):
            own = deepcopy(start.value)
            n = own.train((network_ids(word_ids(utf8(b, "text"), known.value[0])[0], size)
                           for b in by_volume(batches, "text")), rate)
            flat, task = own.flat(), TaskContext.get().partitionId()
            for at in range(0, len(flat) if n else 0, SLICE):
                yield pa.record_batch({"slice": [at // SLICE], "task": [task], "n": [n],
                                       "weights": pa.array([flat[at:at + SLICE].tobytes()], pa.binary())})

        part = texts.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS)) == k % ROUNDS).select("text")
        mean = (part.mapInArrow(train, "slice long, task long, n long, weights binary")
                .groupBy("slice").applyInArrow(mean_weights, "slice long, weights binary").toArrow().sort_by("slice"))
        if mean.num_rows:
            network.load(np.frombuffer(b"".join(mean["weights"].to_pylist()), np.float32))
        start.unpersist()


def score_documents(docs: DataFrame, held_out: str = "crc32(cast(doc_id as string)) % 5 = 1", passes: int = PASSES) -> DataFrame:
    """Scores of whole texts under a model of the documents that are not held out.

    Returns ``doc_id, held_out, n_tokens`` (words and the end), ``n_known``
    (tokens that training text has), ``train_tokens``, ``base_score`` (log10
    probability by smoothed counts) and ``score`` (log10 probability by the
    recurrent network). Counts and the network's weights follow from all
    training documents, and the number of words that the network knows grows
    with the square root of their tokens; it sees each text ``passes`` times. A missing text is empty, that is its
    end alone; a document without id is not held out; repeated rows count and
    are scored each.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    seen = rows.where("not held_out")
    counts = saved(seen.select("text").mapInArrow(count_words, "word string, n long")
                   .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    of = counts.agg(F.count("*").alias("v"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    least = 1
    if of.v > FREQUENT:  # a count that fewer words than FREQUENT exceed
        least = 1 + counts.agg(F.percentile_approx("n", 1 - 0.98 * FREQUENT / of.v, 100_000)).first()[0]
    top = (counts.where((F.col("n") >= least) & (F.col("word") != END)).orderBy(F.desc("n"), "word").toArrow())
    ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    known = pa.concat_arrays([pa.array([END]), *[c.cast(pa.string()) for c in top["word"].chunks]])
    known_n = np.concatenate([[ends], top["n"].to_numpy()])
    size = min(max(VOCABULARY, isqrt(of.n)), len(known))
    rest = float(of.n - known_n[:size].sum()), max(0, of.v - size)

    shared = spark.sparkContext.broadcast((known.slice(0, size), known, known_n))
    network = Network(np.append(known_n[:size], rest[0]))
    train_network(network, seen, shared, size, passes)
    model = spark.sparkContext.broadcast(network)
    rest_log, all_log = np.log10([rest[0] + 0.5 * (rest[1] + 1), of.n + 0.5 * (of.v + 1)])

    def score(batches):
        _, known, known_n = shared.value
        log_n = np.append(np.log10(known_n + 0.5), 0)  # the last: added later, from the table of all counts
        for b in by_volume(batches, "text", 12 << 20):
            ids, bounds, other = word_ids(utf8(b, "text"), known)
            by_count = log_n[ids]
            net = network_ids(ids, size)
            outside = sums(np.where(net == size, by_count - rest_log, 0), bounds)
            missing = np.concatenate([[0], np.cumsum(ids < 0)])[bounds]
            yield pa.record_batch({
                "doc_id": b.column("doc_id"), "held_out": b.column("held_out"), "n_tokens": np.diff(bounds),
                "n_known": sums((ids >= 0) & (known_n[ids] > 0), bounds).astype(np.int64),
                "base_score": sums(by_count - all_log, bounds),
                "score": model.value.score(net, bounds) / np.log(10) + outside,
                "other": pa.ListArray.from_arrays(pa.array(missing, pa.int32()), other)})

    scored = saved(rows.mapInArrow(score, """doc_id long, held_out boolean, n_tokens long, n_known long,
                                             base_score double, score double, other array<string>""")
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    added = (scored.select("row", F.explode("other").alias("word")).join(counts, "word", "left")
             .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log_n"), F.count("n").alias("n")))
    more = F.coalesce("log_n", F.lit(0.0))
    return scored.drop("other").join(added, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
        F.lit(of.n).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"))

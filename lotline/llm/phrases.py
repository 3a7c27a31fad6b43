"""Phrases whose words occur together more often than apart, by language.

Texts are parsed into overlapping chunks. A chunk ends where the content says
so, at a pair of words with a certain hash, and the next one begins with the
same pair. Copies and shared passages therefore fall into the same chunks
wherever they stand, and each distinct chunk is kept once, with its frequency. Phrases
are counted inside the distinct chunks and weighted by it. A phrase belongs to
the chunk that holds its first word before the overlap, so it counts once.

Only a phrase that may reach the least frequency, by a sketch of all phrases,
is ever written out as text.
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
from lotline.llm.sketch import PIECES, bits_for, compressed, frequent, may_be_frequent, restored, sketched
from lotline.llm.tables import saved, shuffles_removed
from lotline.llm.text import by_volume, raw_bytes, utf8

LONGEST = 3  # words of a phrase; neighbouring chunks share one word less
CHUNK = 32  # words of a chunk, on average
VOLUME = 3 << 20  # bytes of text taken at a time
WORD_BYTES = 6  # of an average word with its space, for the size of the sketch
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])  # bytes that no phrase crosses
SPACES = np.isin(np.arange(256), [9, 32])
LOWER = np.where((np.arange(256) > 64) & (np.arange(256) < 91), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
LAST = 10  # ends a text's last chunk, whose phrases all count


class Words(NamedTuple):
    data: np.ndarray  # bytes of all texts, with A-Z lower-cased
    start: np.ndarray  # of each word
    end: np.ndarray
    bounds: np.ndarray  # of the texts in the row of words
    joined: np.ndarray  # whether the next word follows in the same piece of text


def split(texts: pa.Array) -> Words:
    data, start, end, bounds = word_places(texts, SPACES | BREAKS)
    data = LOWER[data]
    breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])[np.append(start, len(data))]
    joined = breaks[1:] == breaks[:-1]
    joined[bounds[1:][bounds[1:] > 0] - 1] = False
    return Words(data, start, end, bounds, joined)


def chunks(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """All chunks of the texts, in order, the text that each comes from, and
    how many of its words count.

    Words are joined by a space, or by a full stop where no phrase goes on.
    """
    w = split(texts)
    if not len(w.start):
        return [], *np.zeros((2, 0), np.int64)
    size = w.end - w.start + 1
    at = np.concatenate([[0], np.cumsum(size)])
    line = np.empty(at[-1], np.uint8)
    inside = np.ones(len(line), bool)
    inside[at[1:] - 1] = False
    mark = np.zeros(len(w.data) + 1, np.int8)
    mark[w.start] += 1
    mark[w.end] -= 1
    line[inside] = w.data[np.cumsum(mark[:-1], dtype=np.int8).astype(bool)]
    line[at[1:] - 1] = np.where(w.joined, 32, ord("."))
    word = hash_stretches(w.data, w.start, w.end)
    pair = mix(word * MIX + np.roll(word, -1)) % np.uint64(CHUNK) == 0
    filled = np.diff(w.bounds) > 0
    first, last = w.bounds[:-1][filled], w.bounds[1:][filled] - 1
    pair[last] = False
    pair[first] = True
    begin = np.flatnonzero(pair)
    text = np.searchsorted(w.bounds, begin, "right") - 1
    stop = np.append(begin[1:], len(word)) + LONGEST - 1  # after the last word of the chunk
    ends = np.append(text[1:] != text[:-1], True)
    stop = np.where(ends, w.bounds[text + 1], np.minimum(stop, w.bounds[text + 1]))
    whole, tail = line.tobytes(), (b"", bytes([LAST]))
    found = [whole[a:b] + tail[e] for a, b, e in zip(at[begin].tolist(), (at[stop] - 1).tolist(), ends.tolist())]
    return found, text, np.diff(np.append(begin, len(word)))


def phrases(lines: pa.Array, lang: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length: ``key, chunk, start, end`` of every phrase that counts in
    its chunk. The key is a hash of its words and its language's hash."""
    w = split(lines)
    chunk = np.repeat(np.arange(len(lines)), np.diff(w.bounds))
    final = w.data[text_ends(lines)[1:] - 1] == LAST
    counted = np.ones(len(chunk), bool)
    for k in range(1, LONGEST):  # words of the overlap count in the next chunk
        counted[w.bounds[1:][~final] - k] = False
    word = hash_stretches(w.data, w.start, w.end)
    key, alive = lang[chunk], counted
    for n in range(LONGEST):
        if n:
            alive = alive & np.append(w.joined, np.zeros(n, bool))[n - 1:n - 1 + len(alive)]
        key = mix(key * MIX + np.append(word[n:], np.zeros(min(n, len(word)), np.uint64)))
        at = np.flatnonzero(alive)
        yield key[at], chunk[at], w.start[at], w.end[at + n]  # chunks are in lower case already


def text_ends(texts: pa.Array) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)])


def language_hash(langs: pa.Array) -> np.ndarray:
    coded = langs.dictionary_encode()
    data, ends = coded.dictionary, text_ends(coded.dictionary)
    joined = np.frombuffer("".join(data.to_pylist()).encode(), np.uint8)
    return hash_stretches(joined, ends[:-1], ends[1:])[coded.indices.to_numpy()]


def parse(docs: DataFrame) -> DataFrame:
    """``lang, chunk, words, n``: distinct chunks, how many of their words count,
    and how often the texts of ``docs`` (lang, text) hold them."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in by_volume(batches, "text", VOLUME):
            found, text, words = chunks(utf8(b, "text"))
            rows = pa.table({"lang": b.column("lang").take(pa.array(text)), "chunk": pa.array(found, pa.binary()), "words": words})
            yield from rows.group_by(["lang", "chunk", "words"]).aggregate([([], "count_all")]).to_batches()

    return (docs.select("lang", "text").mapInArrow(of, "lang string, chunk binary, words long, n long")
            .groupBy("lang", "chunk", "words").agg(F.sum("n").alias("n")))


def phrase_counts(chunked: DataFrame, n_words: int, least: int) -> DataFrame:
    """``lang, phrase, words, f`` of the phrases that occur at least ``least`` times."""
    bits = bits_for(n_words)

    def found(b: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        n = b.column("n").to_numpy()
        for key, chunk, start, end in phrases(b.column("chunk"), language_hash(b.column("lang"))):
            yield key, n[chunk], chunk, start, end

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sketched((x[:2] for b in by_volume(batches, "chunk", VOLUME) for x in found(b)), bits)

    marks = chunked.sparkSession.sparkContext.broadcast(compressed(frequent(chunked.mapInArrow(sketch, PIECES), bits, least)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = restored(marks.value, bits)
        for b in by_volume(batches, "chunk", VOLUME):
            data = raw_bytes(b.column("chunk"))[0].tobytes()
            for k, (key, n, chunk, start, end) in enumerate(found(b)):
                at = np.flatnonzero(may_be_frequent(key, often, bits))
                if not len(at):
                    continue
                at = at[np.argsort(key[at])]
                first = np.flatnonzero(np.diff(key[at], prepend=~key[at[0]]))
                one = at[first]
                text = [data[i:j] for i, j in zip(start[one].tolist(), end[one].tolist())]
                yield pa.record_batch({
                    "lang": b.column("lang").take(pa.array(chunk[one])), "phrase": pa.array(text, pa.binary()).cast(pa.string()),
                    "words": pa.array(np.full(len(one), k + 1, np.int32)), "f": np.add.reduceat(n[at], first)})

    return (chunked.mapInArrow(count, "lang string, phrase string, words int, f long")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(F.col("f") >= least))


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, cover: int = 50) -> DataFrame:
    """The strongest phrases of 2 to 3 words in each language of ``docs`` (lang, text).

    Texts are split at ``.,;:!?`` and line breaks, A-Z count as a-z, and words are what
    spaces and tabs part. A phrase that occurs ``a`` times, ``least`` or more, is cut
    into two parts that occur ``l`` and ``r`` times; its score is the lowest
    ``floor(1000000 * a * a / (l * r))`` of its cuts. It is dropped if a longer
    phrase around it occurs ``cover`` percent as often. Returns ``lang, rank, phrase, a,
    l, r, n, score`` of each language's best ``most``, ``n`` being its words; ties go to the more
    frequent phrase, then to the smaller one. Missing languages count as ``und``,
    missing texts as empty, and repeated rows count each.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    with shuffles_removed(docs.sparkSession):
        chunked = saved(parse(texts), "chunks")
    totals = chunked.groupBy("lang").agg(F.sum(F.col("n") * F.col("words")).alias("n"))
    n_words = chunked.agg(F.sum("words")).first()[0] or 0
    found = phrase_counts(chunked, n_words, least)
    with shuffles_removed(docs.sparkSession):
        counts = saved(found, "phrases")
    long = counts.where("words > 1").withColumnRenamed("f", "a")
    word = F.split("phrase", " ")
    part = lambda k, n: F.array_join(F.slice(word, k, n), " ")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words")).alias("right"))
    side = lambda name, f: counts.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    score = F.expr("(cast(a as decimal(38,0)) * a * 1000000) div (cast(l as decimal(38,0)) * r)")
    scored = (cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    inner = F.explode(F.array(part(F.lit(1), F.lit(LONGEST - 1)), part(F.lit(2), F.lit(LONGEST - 1))))
    around = (long.where(F.col("words") == LONGEST).select("lang", inner.alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < cover * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
            .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))

"""Benchmark decontamination: test passages inside training documents.

Benchmark texts are cut into windows of words, whose digests go to every task
(or are joined by shuffle, should they be too many). Each window of each
document is looked up there; a second digest confirms a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved

WINDOW = 10  # words
BROADCAST_WINDOWS = 5_000_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def word_hashes(text: str) -> Column:
    """Hashes of a text's words: runs of ASCII letters and digits and of all
    characters beyond ASCII, with A-Z lower-cased."""
    # Where no other capitals occur, lower() changes the same letters in less time.
    others = F.col(text).rlike(r"[\P{ASCII}&&[\p{Lu}\p{Lt}\p{IsUppercase}]]")
    low = F.when(others, F.translate(text, CAPITALS, CAPITALS.lower())).otherwise(F.lower(text))
    words = F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.coalesce(F.transform(words, lambda w: F.xxhash64(w)), F.array().cast("array<bigint>"))


def windows(lengths: list[int]) -> Column:
    """(at, words, digest, check) of every window of these lengths over ``hashes``."""
    def of(n: int) -> Column:
        def window(i):
            part = F.slice("hashes", i, n)
            return F.struct((i - 1).alias("at"), F.lit(n).alias("words"), F.xxhash64(part).alias("digest"), F.hash(part).alias("check"))
        return F.when(F.size("hashes") >= n, F.transform(F.sequence(F.lit(1), F.size("hashes") - n + 1), window))

    none = F.array().cast("array<struct<at:int,words:int,digest:bigint,check:int>>")
    return F.concat(none, *[F.coalesce(of(n), none) for n in lengths])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, digest, check``: each item's windows, or the whole of a shorter one."""
    items = benchmark.select("item_id", word_hashes("text").alias("hashes")).where("size(hashes) > 0")
    own = F.when(F.size("hashes") >= WINDOW, windows([WINDOW])).otherwise(
        F.array(F.struct(F.lit(0).alias("at"), F.size("hashes").alias("words"), F.xxhash64("hashes").alias("digest"),
                         F.hash("hashes").alias("check"))))
    return items.select("item_id", F.inline(own)).drop("at").distinct()


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each row of ``docs`` stands in the benchmark.

    Returns ``doc_id, n_words, n_hit`` (words inside a benchmark window),
    ``n_items`` and ``items_sha256`` (the items that the windows come from, sorted as
    strings and joined by commas), ``contaminated`` and ``text_hash``. Missing
    texts have no words; items without words match nothing; repeated rows get
    the same result each.
    """
    found = saved(benchmark_windows(benchmark), "benchmark-windows")
    grams = found.select("words", "digest", "check").distinct().withColumn("hit", F.lit(True))
    lengths = sorted(r.words for r in found.select("words").distinct().collect())  # WINDOW values at most
    if found.count() <= BROADCAST_WINDOWS:
        grams = F.broadcast(grams)
    scanned = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), word_hashes("text").alias("hashes"))
               .select("doc_id", "text_hash", F.size("hashes").cast("long").alias("n_words"), windows(lengths).alias("windows")))
    # The first row of a document stays even without a hit.
    own = F.concat(F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("words"), F.lit(0).cast("long").alias("digest"), F.lit(0).alias("check"))), "windows")
    seen = saved(scanned.select("doc_id", "text_hash", "n_words", F.inline(own)).join(grams, ["words", "digest", "check"], "left")
                 .where("hit or at < 0"), "window-hits")
    key = [F.coalesce("doc_id", F.lit(-1)).alias("id"), "text_hash"]
    hits = seen.where("hit")
    covered = (hits.select(*key, F.explode(F.sequence("at", F.col("at") + F.col("words") - 1)).alias("word")).distinct()
               .groupBy("id", "text_hash").agg(F.count("*").alias("n_hit")))
    items = (hits.select(*key, "words", "digest", "check").distinct().join(found, ["words", "digest", "check"])
             .groupBy("id", "text_hash").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.coalesce("items", F.array().cast("array<string>"))
    return (seen.where("at < 0").select("doc_id", "n_words", *key)
            .join(covered.join(items, ["id", "text_hash"]), ["id", "text_hash"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.size(none).cast("long").alias("n_items"),
                    F.sha2(F.array_join(none, ","), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"), "text_hash"))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    bad = contamination(docs, benchmark).where("contaminated").select("doc_id", "text_hash").distinct()
    return docs.join(bad, docs.doc_id.eqNullSafe(bad.doc_id) & (F.xxhash64(docs.text) == bad.text_hash), "left_anti")

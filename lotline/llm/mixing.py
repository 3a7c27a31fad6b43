"""Mixing sources to target weights, in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks. The mixture
has as many slots as the corpus has blocks. A pseudorandom permutation deals
the targets' shares out to the slots, so the sources' counts in each output
shard are multinomial draws without replacement, whose totals meet the targets. The slots
of a source then run through pseudorandom permutations of its blocks, one
pass after another, and slots and blocks are joined by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import numbered, saved, set_aside

BLOCK = 128  # words
SHARD_SLOTS = 100_000  # blocks of an output shard
MOST_TAKES = 3  # times that a document may appear
SPACE = " \t\n\x0b\f\r"
ROUNDS = 12


def permuted(x: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to n - 1, applied to x.

    In every round a hash decides whether to swap x with its mirror image
    around a point that the key gives; both ask the same hash, so each round
    is a permutation whatever n is.
    """
    def swap(acc, k):
        mirror = F.pmod(F.pmod(F.xxhash64(key, k), n) - acc, n)
        return F.when(F.xxhash64(key, k, F.greatest(acc, mirror)) % 2 == 0, mirror).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), x.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """``key, source_size, target`` of sources given by ``key, source_size``.

    Weights go round the sources in the order of their keys. Sources share the
    sum of all sizes by weight; none gets over ``most`` times its size, and the
    excess goes to the others by weight. In the order in which sources
    fill up, running sums give the level per weight that would balance the
    rest; the first level that its own source can hold is the right one.
    """
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("room") / F.col("weight"), "key")
    ranked = (sizes.withColumn("place", (F.row_number().over(Window.orderBy("key")) - 1) % len(weights))
              .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), "place"))
              .withColumn("room", F.col("source_size") * F.lit(float(most))))
    full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
    fits = F.when(F.col("level") * F.col("weight") <= F.col("room"),
                  F.struct((F.col("room") / F.col("weight")).alias("at"), "level"))
    return (level.withColumn("level", F.min(fits).over(everything)["level"])
            .select("key", "source_size", F.least("room", F.col("level") * F.col("weight")).alias("target")))


def takes(targets: DataFrame, block: int) -> DataFrame:
    """``key, index, times, shard``: how often the mixture takes each block of
    each source, and the first output shard that holds it."""
    # A source's last block may be short, so slots follow from the blocks' mean length.
    blocks = F.ceil(F.col("source_size") / block)
    slots = F.round(F.try_divide(F.col("target") * blocks, "source_size")).cast("long")
    dealt = targets.withColumn("slots", slots).where("slots > 0").select(
        "key", "slots", blocks.alias("blocks"),
        (F.sum("slots").over(Window.orderBy("key")) - F.col("slots")).alias("before"),
        F.sum("slots").over(Window.partitionBy()).alias("all_slots"))
    # A source's slots are listed in steps. They grow out of a few rows, so the number
    # of tasks is given: adaptive execution would put rows this small into one task.
    step, tasks = 4096, int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rank = (dealt.withColumn("step", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {step}"))))
            .repartition(tasks, "key", "step")
            .withColumn("rank", F.explode(F.expr(f"sequence(step * {step}, least(slots, (step + 1) * {step}) - 1)"))))
    slot = permuted(F.col("before") + F.col("rank"), F.col("all_slots"), F.lit("slots"))
    index = permuted(F.col("rank") % F.col("blocks"), F.col("blocks"), F.concat("key", F.expr("rank div blocks").cast("string")))
    return (rank.select("key", index.alias("index"), F.floor(slot / SHARD_SLOTS).alias("shard"))
            .groupBy("key", "index").agg(F.count("*").alias("times"), F.min("shard").alias("shard")))


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = BLOCK) -> DataFrame:
    """What the mixture takes of each row of ``docs``.

    Returns ``doc_id, source, size`` (words), ``source_size, target, taken``
    (words, repeats counted), ``shard`` (the first output shard with part of the
    document) and ``pieces`` (array of first word, words, times). Sources go in
    code-point order, a missing one last. A missing text has no words and gives
    no piece. Repeated rows are documents of their own, and runs over the same rows agree.
    """
    return row_pieces(docs.withColumn("_row", F.monotonically_increasing_id()), weights, block).drop("_row")


def row_pieces(docs: DataFrame, weights: tuple[float, ...], block: int) -> DataFrame:
    """:func:`mix` of rows with a number ``_row``, which the result has too."""
    text = F.btrim("text", F.lit(SPACE))
    size = F.when(F.length(text) > 0, F.size(F.split(text, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")
    rows = saved(docs.select("_row", "doc_id", "source", size.alias("size"), F.xxhash64("text").alias("digest"),
                             F.when(F.col("source").isNull(), "2").otherwise(F.concat(F.lit("1"), "source")).alias("key")), "sizes")
    stretches = 1 + int(rows.count() ** 0.5)  # so many numbers of documents, of so many documents each
    rows = rows.withColumn("stretch", F.pmod(F.xxhash64(F.coalesce("doc_id", "digest"), "size"), F.lit(stretches)))
    sums = rows.groupBy("key", "stretch").agg(F.sum("size").alias("n"))
    targets = saved(source_targets(sums.groupBy("key").agg(F.sum("n").alias("source_size")), weights, MOST_TAKES), "targets")
    starts = sums.withColumn("before", F.sum("n").over(Window.partitionBy("key").orderBy("stretch")) - F.col("n")).drop("n")
    within = Window.partitionBy("key", "stretch").orderBy("doc_id", "size", "digest")
    placed = (rows.withColumn("nth", F.row_number().over(within))
              .withColumn("inside", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(starts, ["key", "stretch"])
              .withColumn("start", F.col("before") + F.col("inside")))
    parts = placed.withColumn("index", F.explode_outer(F.expr(
        f"if(size > 0, sequence(start div {block}, (start + size - 1) div {block}), null)")))
    first = F.greatest(F.col("index") * block - F.col("start"), F.lit(0))
    last = F.least((F.col("index") + 1) * block - F.col("start"), F.col("size"))
    piece = F.struct(first.alias("first"), (last - first).alias("words"), "times")
    return (parts.join(takes(targets, block), ["key", "index"], "left")
            .groupBy("key", "stretch", "nth", "_row", "doc_id", "source", "size")
            .agg(F.coalesce(F.sum((last - first) * F.col("times")), F.lit(0)).alias("taken"), F.min("shard").alias("shard"),
                 F.array_sort(F.collect_list(F.when(F.col("times") > 0, piece))).alias("pieces"))
            .join(targets, "key")
            .select("_row", "doc_id", "source", "size", "source_size", "target", "taken", "shard", "pieces"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), block: int = BLOCK) -> DataFrame:
    """The mixture as documents, with the columns of ``docs``.

    A document appears once for the words taken once or more, again for those
    taken twice or more, and so on. Each row takes its own pieces, whether or not it
    has a ``doc_id`` or shares it; rows without words are left out.
    """
    own, names = set_aside(docs, ("doc_id", "text", "source", "n_chars"))
    rows = numbered(own)
    pieces = row_pieces(rows, weights, block).where("taken > 0").select("_row", F.col("pieces").alias("_pieces"))
    copies = (rows.join(pieces, "_row")
              .withColumn("_words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0)))
              .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.array_max(F.transform("_pieces", lambda p: p["times"])).cast("int")))))
    chosen = F.transform(F.filter("_pieces", lambda p: p["times"] >= F.col("_copy")),
                         lambda p: F.slice("_words", p["first"].cast("int") + 1, p["words"].cast("int")))
    text = F.array_join(F.flatten(chosen), "")
    out = copies.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast("long"))
    return out.select(*names).toDF(*docs.columns)

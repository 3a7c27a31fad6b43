"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """``node, root``: every node of the links ``a, b`` and the least node it reaches.

    Each round first links the larger neighbours of a node to the least node
    around it, then the smaller ones; the links shrink to a star around each
    component's least node in a number of rounds that grows with the
    logarithm of its size. Rounds are written to the shared folder, so that a
    lost executor costs one round. Joins are merged, since the many rounds would
    otherwise each leave a copy of a side in the driver.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                  .where("node <> root").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("least", "node"))
        large = (both.where("root > node").join(least.hint("merge"), "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root").distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least.hint("merge"), "node")
        edges = saved(small.select(F.col("root").alias("node"), F.col("least").alias("root")).where("node <> root")
                      .unionByName(small.select("node", F.col("least").alias("root"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20)"))).first()
        if now == before:
            return edges
        before = now

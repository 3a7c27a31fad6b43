"""From raw documents to a packed training mixture, in five stages.

Each stage is a function of (spark, docs, data_dir). :func:`run` writes every
stage's documents to the shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import contamination, jobs, mixing, quality, simhash
from lotline.llm.tables import numbered, saved, set_aside


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what a model of trusted text finds unlikely."""
    return quality.accepted(docs, jobs.table(spark, data_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies: the one with the smallest id.

    Documents are told apart by row, so those without an id, and different
    texts that share one, each stay. A document without an id is kept only if
    none of its near-copies has one.
    """
    own, names = set_aside(docs, ("doc_id", "text"))
    rows = numbered(own)
    groups = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = (rows.select("_row", "doc_id").join(groups.select(F.col("doc_id").alias("_row"), "component_id"), "_row")
            .groupBy("component_id").agg(best["_row"].alias("_row")).select("_row"))
    return rows.join(kept, "_row", "left_semi").select(*names).toDF(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return contamination.without_contamination(docs, jobs.table(spark, data_dir, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes words from each source up to its target, repeating or leaving out parts of documents."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Writes the mixture as token-id files; returns each document's place in them."""
    return jobs.packed_ids(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("source mixing", weighted_sources),
    ("token-id files", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

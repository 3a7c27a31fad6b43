"""One job per operator over a folder of corpus tables: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.llm import contamination, mixing, nearest, packed, pages, phrases, quality, repeats, scoring, simhash, tokens, urls
from lotline.llm.tables import ship_package
from lotline.session import run_dir

BYTE_BPE = "byte_bpe_50k.json"
# Rules of the URL filter: host, path, verdict.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it stays."""
    judged = quality.classify(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return judged.select("doc_id", "lang", "perplexity", "threshold", "keep")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark passages, and the items concerned."""
    return contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule that decides on every page's URL, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge(table(spark, data_dir, "pages"), rules).drop("url")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that the source, the language and each line of the text of every document take."""
    return tokens.section_token_counts(table(spark, data_dir, "documents"), vocabulary(), ("source", "lang", "text"))


def packed_ids(docs: DataFrame) -> DataFrame:
    """Write documents as token-id files and return, read from them, each one's
    place, number of ids and checksum."""
    path = run_dir(docs.sparkSession, "packed")
    packed.write(docs, vocabulary(), END_ID, path)
    documents = packed.read(docs.sparkSession, path, with_ids=False).drop("ids")
    return packed.with_start(documents, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place, number of ids and checksum in Huffman-coded token-id files."""
    return packed_ids(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by word counts and by a recurrent network."""
    return scoring.score_documents(table(spark, data_dir, "documents"))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return pages.extract(table(spark, data_dir, "pages"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mixture at source weights 1, 2, 3 takes of every document."""
    return mixing.mix(table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shard")


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return nearest.top_k(table(spark, data_dir, "embeddings"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to three words in each language."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that an earlier one has in the same passage, and a digest of the others."""
    left = repeats.without_repeats(table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

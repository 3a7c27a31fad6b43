"""Streaming quarantine of unusable arrivals.

Fetch attempts that fail their payload check (HTTP errors, malformed bodies,
empty answers where the feed must have data) and landed file copies that a
positional load would reject are written to quarantine tables as they arrive.

Attempts are checked one by one, so each epoch's rejects are written to that
epoch's own partition. A landed copy is checked as a whole, and its lines may
arrive over several epochs, so lines are kept in a raw store partitioned by
the day they landed, and every day a batch touches is checked again from all
of its lines and its partition rewritten. Both writes replace exactly what a
replayed epoch would produce, so a restart neither loses nor repeats entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline.sources import landing, responses
from lotline.streaming.ingest import RawStore, Source, batch_key, envelope_stream, from_envelope

_KINDS = {
    "weather_responses": responses.WEATHER,
    "availability_responses": responses.AVAILABILITY,
    "carpark_info_responses": responses.CATALOG,
}
QUARANTINE_SCHEMA = "source STRING, item STRING, arrived_at TIMESTAMP_NTZ, reason STRING"


def failed_attempts(batch: DataFrame) -> DataFrame:
    """Attempts in an envelope batch whose payload check does not pass."""
    parts = []
    for table, kind in _KINDS.items():
        attempts = batch.where(F.col("kind") == table)
        labelled = responses.label(attempts, kind).select("kind", "id", "feed", "arrived_at", "outcome")
        parts.append(labelled)
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.where(~responses.passed(F.col("outcome"), F.col("feed"))).select(
        F.col("kind").alias("source"), F.col("id").cast("string").alias("item"),
        "arrived_at", F.col("outcome").alias("reason"))


def rejected_copies(lines: DataFrame) -> DataFrame:
    """Landed file copies a positional load rejects."""
    return landing.load(lines, copies="all").rejected.select(
        F.lit("availability_lines").alias("source"), F.col("file_name").alias("item"),
        F.col("landed_at").alias("arrived_at"), F.lit("unparseable").alias("reason"))


class Quarantine:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lines = RawStore(spark, self.root, "landed_lines", date_column="arrived_at")

    @property
    def attempts_path(self) -> str:
        return f"{self.root}/quarantine_attempts"

    @property
    def files_path(self) -> str:
        return f"{self.root}/quarantine_files"

    def handle(self, batch: DataFrame, epoch: str) -> None:
        (failed_attempts(batch.where(F.col("kind") != "availability_lines"))
         .withColumn("epoch", F.lit(epoch))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.attempts_path))
        lines = batch.where(F.col("kind") == "availability_lines")
        self.lines.land(lines, epoch)
        days = lines.select(F.to_date("arrived_at").alias("load_date")).distinct() \
            .checkpoint(eager=True)
        if days.isEmpty():
            return
        stored = self.lines.read(days)
        (rejected_copies(from_envelope(stored, "availability_lines"))
         .withColumn("landed_date", F.to_date("arrived_at"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landed_date").parquet(self.files_path))

    def read(self) -> DataFrame:
        attempts = self.spark.read.schema(QUARANTINE_SCHEMA + ", epoch STRING").parquet(
            self.attempts_path).drop("epoch").dropDuplicates(["source", "item"])
        files = self.spark.read.schema(QUARANTINE_SCHEMA + ", landed_date DATE").parquet(
            self.files_path).drop("landed_date")
        return attempts.unionByName(files)


def start_quarantine(spark: SparkSession, sources: dict[str, Source], root: str,
                     checkpoint: str, available_now: bool = True,
                     processing_time: str = "1 minute",
                     max_files_per_trigger: int | None = None):
    """Start the quarantine stream; returns the query and the quarantine store."""
    q = Quarantine(spark, root)
    env = envelope_stream(spark, sources, max_files_per_trigger)
    w = env.writeStream.foreachBatch(
        lambda batch, epoch: q.handle(batch, batch_key(checkpoint, epoch))).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start(), q

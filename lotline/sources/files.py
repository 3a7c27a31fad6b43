"""File sinks and scans: CSV landing and loading, saved JSON snapshots.

Files are written with Spark's writers, one folder per partition value
(``region=<r>/tick=<yyyyMMddTHHmmss>/``), with dynamic partition overwrite so
that rewriting a tick replaces its file and nothing else. Loaders take the
region, feed and tick back from the file path through ``_metadata``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import schemas
from lotline.functions.text import loose_number, strict_int
from lotline.functions.timefmt import csv_time_text, parse_tick, strict_landed_time, tick_text

# Text is written and read as it is: no trimming of spaces, NULL as an empty
# field, quotes doubled inside quoted fields.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_TICK_IN_PATH = r"(?:tick=|_)(\d{8}T\d{6})"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _path_part(pattern: str) -> F.Column:
    return F.regexp_extract(F.col("_metadata.file_path"), pattern, 1)


def _dealt_by_file(rows: DataFrame, *key: str) -> DataFrame:
    """Rows of one file together, the files spread over all cores. Without a
    number of parts, Spark merges small ones, and one task writes every file."""
    return rows.repartition(3 * rows.sparkSession.sparkContext.defaultParallelism, *key)


@contextmanager
def _folders_listed_together(spark: SparkSession) -> Iterator[None]:
    """Listing thousands of folders takes a task for a share of them, not one for each."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(3 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def write_availability_csv(staged: DataFrame, root: str, snapshots: DataFrame | None = None) -> None:
    """Land staged availability as CSV, one file per region and tick, header
    first, columns in the staging order, times as yyyy-MM-dd HH:mm:ss.

    ``snapshots`` (region, batch_ts) lists those that get a file even without
    rows. Lines are written as text, since a CSV writer starts no file, and so
    writes no header, for a tick without rows.
    """
    key = ["region", tick_text("batch_ts").alias("tick")]
    fields = F.struct(csv_time_text("date_time").alias("date_time"), *schemas.LANDED_COLUMNS[1:])
    lines = staged.select(*key, F.lit(1).alias("part"), F.to_csv(fields, CSV_OPTIONS).alias("line"))
    files = staged.select("region", "batch_ts")
    if snapshots is not None:
        files = files.unionByName(snapshots.select("region", "batch_ts"))
    heads = files.distinct().select(*key, F.lit(0).alias("part"), F.lit(",".join(schemas.LANDED_HEADER)).alias("line"))
    (_dealt_by_file(heads.unionByName(lines), "region", "tick").sortWithinPartitions("region", "tick", "part")
     .select("region", "tick", "line").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("region", "tick").text(root))


def read_availability_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load landed availability CSV files positionally into staged rows."""
    schema = "date_time STRING, carpark_id STRING, lot_type STRING, lots_available STRING, total_lots STRING"
    with _folders_listed_together(spark):
        df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
              .option("basePath", root).csv(root))
    return df.select(
        _path_part(r"region=(\d+)/").cast("int").alias("region"),
        parse_tick(_path_part(_TICK_IN_PATH)).alias("batch_ts"),
        strict_landed_time("date_time").alias("date_time"),
        "carpark_id", "lot_type",
        strict_int("lots_available").alias("lots_available"),
        strict_int("total_lots").alias("total_lots"),
    )


def write_weather_csv(staged_weather: DataFrame, root: str) -> None:
    """Land staged weather readings as CSV, one file per feed, region and tick,
    with the header timestamp,station_id,value."""
    out = staged_weather.select(
        "region", "feed", tick_text("batch_ts").alias("tick"),
        csv_time_text("date_time").alias("timestamp"), "station_id", "value",
    )
    (_dealt_by_file(out, "region", "feed", "tick").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS)
     .partitionBy("region", "feed", "tick").csv(root))


def read_weather_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load landed weather CSV files positionally: time, station, value."""
    schema = "date_time STRING, station_id STRING, value STRING"
    with _folders_listed_together(spark):
        df = (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
              .option("basePath", root).csv(root))
    return df.select(
        _path_part(r"feed=([a-z_]+)/").alias("feed"),
        _path_part(r"region=(\d+)/").cast("int").alias("region"),
        parse_tick(_path_part(_TICK_IN_PATH)).alias("batch_ts"),
        strict_landed_time("date_time").alias("date_time"),
        "station_id", loose_number("value").alias("value"),
    )


def write_json_snapshots(selected: DataFrame, root: str) -> None:
    """Save each selected response's body verbatim, one file per page and tick."""
    out = selected.select(F.col("page"), tick_text("batch_ts").alias("tick"), "body")
    (_dealt_by_file(out, "page", "tick").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("page", "tick").text(root))


def read_json_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Read saved availability snapshots with the declared payload schema.

    Returns (page, batch_ts, payload) with page and tick from the file path,
    the shape the availability flattener takes.
    """
    schema = schemas.AVAILABILITY_PAYLOAD.rsplit(",", 1)[0]
    with _folders_listed_together(spark):
        df = (spark.read.schema(schema).option("multiLine", "true")
              .option("basePath", root).json(root))
    return df.select(
        _path_part(r"page=(\d+)/").cast("int").alias("page"),
        parse_tick(_path_part(_TICK_IN_PATH)).alias("batch_ts"),
        F.struct(*[F.col(c) for c in ("items",)]).alias("payload"),
    )

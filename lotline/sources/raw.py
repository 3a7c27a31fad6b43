"""Readers for the raw archive tables the warehouse is built from.

The archive holds one row per fetch attempt of each JSON feed and one row per
line of each landed availability CSV file. Every reader projects the columns
it names, so the Parquet scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_TABLES = (
    "weather_responses",
    "availability_responses",
    "availability_lines",
    "carpark_info_responses",
    "feed_catalog",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def weather_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_responses")


def availability_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability_responses")


def carpark_info_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "carpark_info_responses")


def availability_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "availability_lines")


def feed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_catalog")


def responses(
    weather: DataFrame | None = None,
    availability: DataFrame | None = None,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """All fetch attempts in one shape: table_name, response_id, feed, page,
    batch_ts, fetched_at, status, body. A catalog page's offset is its page."""
    parts = []
    if weather is not None:
        parts.append(weather.select(
            F.lit("weather_responses").alias("table_name"), "response_id", "feed", "page",
            "batch_ts", "fetched_at", "status", "body"))
    if availability is not None:
        parts.append(availability.select(
            F.lit("availability_responses").alias("table_name"), "response_id",
            F.lit("carpark_availability").alias("feed"), "page", "batch_ts", "fetched_at",
            "status", "body"))
    if catalog is not None:
        parts.append(catalog.select(
            F.lit("carpark_info_responses").alias("table_name"), "response_id",
            F.lit("carpark_info").alias("feed"), F.col("page_offset").alias("page"),
            "batch_ts", "fetched_at", "status", "body"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
